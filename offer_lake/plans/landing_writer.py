"""Landing captures: four JSON documents per batch directory.

Each capture goes to ``<root>/offres_api/offres/search_date=D/query=SLUG/
range=R``.  Per directory the latest capture (``saved_at``, then larger
``capture_id``) wins, as the collector overwrites a page it fetches again.
Documents are built as JSON in Spark expressions; only the final file
writes run in Python, from the executors, with ``metadata.json`` last so
that its presence marks a complete batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.functions import http as H
from offer_lake.functions import json as J
from offer_lake.functions.text import SLUG_SQL, slug
from offer_lake.operators.captures import ENDPOINT, SOURCE, batch_dir, result_count
from offer_lake.plans.files import write_documents

# (column, file name), in writing order: metadata.json last marks a batch complete.
DOCUMENTS = [
    ("response_doc", "response.json"),
    ("headers_doc", "headers.json"),
    ("request_doc", "request.json"),
    ("metadata_doc", "metadata.json"),
]


def landable(captures: DataFrame) -> DataFrame:
    """Captures with a safe range and a body whose ``resultats`` is absent or an array."""
    with_dir = captures.withColumn(
        "batch_dir", batch_dir(F.col("search_date"), slug("query"), F.col("range"))
    )
    ok = J.once(J.body_fields(F.col("body")), lambda f: f["is_object"] & (~f["has_results"] | f["n_results"].isNotNull()))
    return with_dir.where(F.col("batch_dir").isNotNull() & ok)


def winners(captures: DataFrame) -> DataFrame:
    """The capture that is written for each directory (latest saved_at, larger id)."""
    cols = [c for c in captures.columns if c != "batch_dir"]
    return landable(captures).groupBy("batch_dir").agg(
        F.max_by(F.struct(*cols), F.struct("saved_at", "capture_id")).alias("w")
    ).select("batch_dir", "w.*")


def documents(w: DataFrame) -> DataFrame:
    """The four document texts of each winning capture."""
    request = F.struct(
        "method", "url",
        H.url_params("url").alias("params"),
        H.first_value_map(H.without_header("request_headers", "authorization")).alias("headers"),
    )
    metadata = F.struct(
        F.lit(SOURCE).alias("source"),
        F.lit(ENDPOINT).alias("endpoint"),
        "query", "range", "status_code",
        H.header("response_headers", "content-range").alias("content_range"),
        H.header("response_headers", "accept-range").alias("accept_range"),
        result_count(F.col("body")).alias("result_count"),
        F.date_format("saved_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias("saved_at"),
    )
    keep_nulls = {"ignoreNullFields": "false"}
    return w.select(
        "batch_dir", "capture_id", "query", "range", "search_date", "status_code",
        result_count(F.col("body")).alias("result_count"),
        F.col("body").alias("response_doc"),
        F.to_json(H.first_value_map(F.col("response_headers"))).alias("headers_doc"),
        F.to_json(request, keep_nulls).alias("request_doc"),
        F.to_json(metadata, keep_nulls).alias("metadata_doc"),
    )


def land_captures(captures: DataFrame, root: str) -> DataFrame:
    """Write the landing tree below ``root``; one row per directory written.

    Re-running writes identical files.  The returned table is materialised
    with ``checkpoint()`` in the shared checkpoint folder, so the files are
    written exactly once per call.
    """
    session.ensure_checkpoint_dir(captures.sparkSession)
    done = write_documents(documents(winners(captures)), root, "batch_dir", DOCUMENTS).checkpoint()
    return done.select(
        F.concat(F.lit(root.rstrip("/") + "/"), F.col("batch_dir")).alias("batch_dir"), "capture_id",
        F.regexp_extract("batch_dir", r"/query=([^/]*)/", 1).alias("slug"),
        "search_date", "range", "status_code", "result_count",
    )


def run_report(landed: DataFrame) -> DataFrame:
    """Per search date and keyword slug: batches, offers, successful batches, worst status."""
    return landed.groupBy("search_date", "slug").agg(
        F.count("*").alias("n_batches"),
        F.coalesce(F.sum("result_count"), F.lit(0)).cast("bigint").alias("n_offers"),
        F.count_if(F.col("status_code").isin(200, 206)).alias("n_ok"),
        F.max("status_code").alias("max_status"),
    )


def bronze_rows(w: DataFrame) -> DataFrame:
    """Bronze rows of freshly landed winners, without reading the files back.

    Same rules as loading the landing tree: a directory whose capture has
    an element without a string ``id`` is skipped whole, and an id that a
    page repeats counts once, at its first position.
    """
    page = J.once(J.offers(F.col("body")), lambda offers: F.when(
        ~F.exists(offers, lambda e: J.string_id(e["id"]).isNull()), J.first_of_each_id(offers)
    ))
    rows = w.select("batch_dir", "search_date", "query", "range", F.lit(SOURCE).alias("source"), "saved_at", F.inline_outer(page))
    return rows.where(F.length("offer_id") > 0)


# --- reference SQL (DuckDB) ------------------------------------------------

INGEST_RUN_REPORT_SQL = """WITH
cap AS (SELECT DISTINCT ON (capture_id) * FROM captures),
landable AS (
  SELECT *, """ + SLUG_SQL.format(q="query") + """ AS slug,
         CASE WHEN json_type(body, '$.resultats') = 'ARRAY' THEN json_array_length(body, '$.resultats')
              ELSE 0 END AS result_count
  FROM cap
  WHERE regexp_full_match("range", '[0-9]+-[0-9]+') AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND (json_type(body, '$.resultats') = 'ARRAY' OR NOT list_contains(json_keys(body), 'resultats'))
),
winners AS (
  SELECT search_date, slug, "range", arg_max(status_code, (saved_at, capture_id)) AS status_code,
         arg_max(result_count, (saved_at, capture_id)) AS result_count
  FROM landable GROUP BY search_date, slug, "range"
)
SELECT search_date, slug, count(*) AS n_batches, COALESCE(sum(result_count), 0)::BIGINT AS n_offers,
       count(*) FILTER (WHERE status_code IN (200, 206)) AS n_ok, max(status_code) AS max_status
FROM winners GROUP BY search_date, slug"""
