"""Readers for the stored tables of a lake folder.

Each reader names its columns, so Parquet scans read only what a job uses
and a schema change in the files fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CAPTURE_COLUMNS = [
    "capture_id", "query", "range", "search_date", "saved_at", "method",
    "url", "request_headers", "status_code", "response_headers", "body",
]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def captures(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "captures").select(*CAPTURE_COLUMNS)


def offer_details(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "offer_details").select(
        "fetch_id", "offer_id", "fetched_at", "status_code", "body"
    )


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "landing_files").select("file_path", "content", "modified_at")


def search_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "search_keywords").select("keyword_id", "keyword", "lang")


def tech_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "tech_terms").select("term_id", "term", "kind")


def occupation_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "occupation_codes").select("rome_code", "label", "is_target")


def departments(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "departments").select("dept_code", "dept_name", "in_idf")
