"""Refreshing the whole lake: landing tree, bronze, silver, bridge and gold.

Every step only adds what is new, so a refresh that was stopped is simply run
again, and one without new data changes no table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.operators import gold, offers
from offer_lake.plans import bronze, silver
from offer_lake.plans.files import add_missing
from offer_lake.plans.landing_writer import land_captures
from offer_lake.plans.search_index import update_index

BRIDGE = ["offer_id", "source_query", "search_date", "range"]


@dataclass(frozen=True)
class Lake:
    """Where a lake keeps its tables: ``bronze`` in the catalog, the others below ``folder``."""

    bronze: str
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest state of a table that is stored whole with every run."""
    stored = spark.read.parquet(path)
    return stored.where(F.col("run") == stored.agg(F.max("run")).scalar()).drop("run")


def store_snapshot(rows: DataFrame, path: str) -> None:
    """Store ``rows`` as the newest state of the table, unless it is that already."""
    spark, run = rows.sparkSession, 0
    session.ensure_checkpoint_dir(spark)
    rows = rows.checkpoint()
    if session.exists(spark, path):
        stored = read_snapshot(spark, path).select(*rows.columns)
        if rows.exceptAll(stored).isEmpty() and stored.exceptAll(rows).isEmpty():
            return
        run = spark.read.parquet(path).agg(F.max("run")).first()[0] + 1
    rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(path)


def rows_of_new_sightings(stored: DataFrame, path: str) -> DataFrame:
    """The bronze rows of all offers that have more of them than the silver table at ``path`` counts.

    Bronze only grows, so no other offer has changed.  Just the ids are read to find them.
    """
    spark = stored.sparkSession
    if not session.exists(spark, path):
        return stored
    counts = stored.groupBy("offer_id").agg(F.count("*").alias("n_sightings"))
    touched = counts.join(silver.read_table(spark, path).select("offer_id", "n_sightings"), ["offer_id", "n_sightings"], "left_anti")
    return stored.join(touched.select("offer_id"), "offer_id", "left_semi")


def refresh_lake(captures: DataFrame, root: str, lake: Lake) -> DataFrame:
    """Land ``captures`` in zone ``new`` of the landing tree and bring all tables up to date.

    The tree at ``root`` may hold zones of earlier collectors, which are
    loaded too.  Writes, below the lake's folder, ``rejected_batches`` (with
    reasons), ``silver`` (one row per offer), ``search_index`` (their words),
    ``bridge`` (which search returned which offer) and ``weekly_offers``, which
    is returned.  Landing files that have not changed are not opened again.
    """
    spark = captures.sparkSession
    land_captures(captures, f"{root}/new")
    rejected = bronze.load_bronze(spark, root, lake.bronze, lake.folder, strict=False)
    add_missing(rejected, lake.path("rejected_batches"))
    stored = spark.table(lake.bronze)
    silver.store_changes(
        offers.silver_from_bronze(rows_of_new_sightings(stored, lake.path("silver"))), lake.path("silver"),
        ["offer_id", "raw_directory_path", "first_seen", "last_seen", "n_sightings"],
    )
    update_index(silver.read_table(spark, lake.path("silver")), lake.path("search_index"))
    found = stored.where("offer_id <> ''").select("offer_id", F.col("query").alias("source_query"), "search_date", "range")
    add_missing(found.distinct().select(*BRIDGE), lake.path("bridge"), "search_date")
    weekly = gold.weekly_offers_by_code(stored, silver.read_table(spark, lake.path("silver")))
    store_snapshot(weekly, lake.path("weekly_offers"))
    return read_snapshot(spark, lake.path("weekly_offers"))
