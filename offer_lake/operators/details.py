"""Search records against records fetched from the per-offer detail endpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offer_lake.functions import json as J
from offer_lake.functions.text import CLEAN_SQL, clean
from offer_lake.operators.offers import SILVER_CTE, select_typed


def latest_details(details: DataFrame) -> DataFrame:
    """Per offer id, the newest successful fetch whose body is a JSON object."""
    ok = details.where((F.col("status_code") == 200) & J.whole_object(F.col("body")).isNotNull())
    return ok.groupBy("offer_id").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "body"), F.struct("fetched_at", "fetch_id")).alias("d")
    ).select("offer_id", "d.fetch_id", "d.fetched_at", F.col("d.body").alias("detail"))


def _side(m: Column, key: Column, side: str) -> list[Column]:
    """Presence, JSON text and string value of ``key`` in the parsed record ``m``."""
    v = F.try_element_at(m, key)
    return [
        F.map_contains_key(m, key).alias(f"in_{side}"),
        F.to_json(v).alias(f"{side}_json"),
        F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")).alias(f"{side}_str"),
    ]


def compare_details(silver: DataFrame, details: DataFrame) -> DataFrame:
    """Top-level fields missing, truncated or different between search and detail records.

    Both records of an offer are parsed once, side by side in one row, and
    every key of either record becomes one compared entry: one pass over
    the pairs, with no join between the two sides.
    """
    latest = latest_details(details)
    pairs = silver.select("offer_id", F.col("payload").alias("search")).join(latest, "offer_id")
    maps = pairs.select(
        "offer_id",
        F.from_json("search", "map<string,variant>").alias("sm"),
        F.from_json("detail", "map<string,variant>").alias("dm"),
    )
    keys = F.array_union(F.coalesce(F.map_keys("sm"), F.array()), F.coalesce(F.map_keys("dm"), F.array()))
    entries = maps.select(
        "offer_id",
        F.explode(F.transform(keys, lambda k: F.struct(
            k.alias("field"), *_side(F.col("sm"), k, "s"), *_side(F.col("dm"), k, "d")
        ))).alias("e"),
    ).select("offer_id", "e.*")
    status = (
        F.when(~F.coalesce(F.col("in_s"), F.lit(False)), "missing_in_search")
        .when(~F.coalesce(F.col("in_d"), F.lit(False)), "missing_in_detail")
        .when(
            F.col("s_str").isNotNull() & F.col("d_str").isNotNull()
            & (F.length("d_str") > F.length("s_str")) & F.startswith("d_str", "s_str"),
            "truncated",
        )
        .when(F.col("s_json") != F.col("d_json"), "different")
    )
    return entries.select("offer_id", "field", status.alias("status")).where(F.col("status").isNotNull())


def detail_refresh_queue(silver: DataFrame, details: DataFrame) -> DataFrame:
    """Offers whose detail is missing or older than their latest update."""
    fetched = details.where(F.col("status_code") == 200).groupBy("offer_id").agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    joined = silver.select("offer_id", "date_updated").join(fetched, "offer_id", "left")
    reason = F.when(F.col("last_fetched_at").isNull(), "never_fetched").when(
        F.col("date_updated") > F.col("last_fetched_at"), "stale"
    )
    return joined.select("offer_id", "date_updated", "last_fetched_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def enriched_payloads(silver: DataFrame, details: DataFrame) -> DataFrame:
    """Silver offers with the newer detail record merged in, key by key.

    When the latest detail was fetched after the silver version was saved,
    its top-level values replace the silver ones and its extra keys are
    added; keys only in silver stay.  Values are merged as variants, so
    JSON types survive.  Columns: offer_id, payload (merged JSON), source,
    saved_at, fetched_at.
    """
    latest = latest_details(details)
    joined = silver.select("offer_id", "saved_at", "payload").join(latest, "offer_id", "left")
    newer = F.coalesce(F.col("fetched_at") > F.col("saved_at"), F.lit(False))
    mine = F.from_json("payload", "map<string,variant>")
    theirs = F.from_json("detail", "map<string,variant>")
    merged = F.map_concat(F.map_filter(mine, lambda k, v: ~F.array_contains(F.map_keys(theirs), k)), theirs)
    return joined.select(
        "offer_id",
        F.when(newer, F.to_json(merged)).otherwise(F.col("payload")).alias("payload"),
        F.when(newer, "detail").otherwise("search").alias("source"),
        "saved_at",
        "fetched_at",
    )


def enriched_silver(silver: DataFrame, details: DataFrame) -> DataFrame:
    """The enriched silver table: typed fields of the merged records, with provenance."""
    e = enriched_payloads(silver, details)
    return select_typed(e, F.col("payload"), "offer_id", "source", "saved_at", "fetched_at", "payload")


def enrich_offers_with_details(silver: DataFrame, details: DataFrame) -> DataFrame:
    """Title, description length and openings of each offer after merging newer details."""
    e = enriched_silver(silver, details)
    return e.select(
        "offer_id",
        F.col("intitule").alias("title"),
        F.length("description").cast("int").alias("description_length"),
        F.col("nombrePostes").alias("positions"),
        "source",
    )


# --- reference SQL (DuckDB) ------------------------------------------------

DETAIL_REFRESH_QUEUE_SQL = "WITH " + SILVER_CTE + """,
fetched AS (SELECT offer_id, max(fetched_at) AS last_fetched_at FROM offer_details WHERE status_code = 200 GROUP BY offer_id),
joined AS (
  SELECT s.offer_id, s.date_updated, f.last_fetched_at,
         CASE WHEN f.last_fetched_at IS NULL THEN 'never_fetched'
              WHEN s.date_updated > f.last_fetched_at THEN 'stale' END AS reason
  FROM silver s LEFT JOIN fetched f USING (offer_id)
)
SELECT * FROM joined WHERE reason IS NOT NULL"""

ENRICH_OFFERS_WITH_DETAILS_SQL = "WITH " + SILVER_CTE + """,
latest AS (
  SELECT offer_id, arg_max(body, (fetched_at, fetch_id)) AS detail, max(fetched_at) AS fetched_at
  FROM offer_details
  WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  GROUP BY offer_id
),
joined AS (
  SELECT s.offer_id, s.payload, l.detail, COALESCE(l.fetched_at > s.saved_at, false) AS newer
  FROM silver s LEFT JOIN latest l USING (offer_id)
),
picked AS (
  SELECT offer_id, newer,
         CASE WHEN newer AND list_contains(json_keys(detail), 'intitule') THEN detail ->> 'intitule' ELSE payload ->> 'intitule' END AS t,
         CASE WHEN newer AND list_contains(json_keys(detail), 'description') THEN detail ->> 'description' ELSE payload ->> 'description' END AS d,
         CASE WHEN newer AND list_contains(json_keys(detail), 'nombrePostes') THEN detail ->> 'nombrePostes' ELSE payload ->> 'nombrePostes' END AS p
  FROM joined
)
SELECT offer_id, """ + CLEAN_SQL.format(x="t") + """ AS title,
       length(""" + CLEAN_SQL.format(x="d") + """)::INTEGER AS description_length,
       TRY_CAST(""" + CLEAN_SQL.format(x="p") + """ AS INTEGER) AS positions,
       CASE WHEN newer THEN 'detail' ELSE 'search' END AS source
FROM picked"""
