"""Tables over sightings through time: lifecycles, churn, versions, quality.

Inputs are sightings (:func:`offers.sightings`): one row per distinct
capture and offer id, with the capture's query, range, dates and the
offer's JSON payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.functions.text import SLUG_SQL, clean, range_start, slug, valid_range
from offer_lake.operators.gold import ratio
from offer_lake.operators.offers import SIGHTINGS_CTE, SILVER_CTE, instant


def with_keyword(sights: DataFrame) -> DataFrame:
    """Sightings with ``keyword``, the slug of their query (computed per distinct query)."""
    if "keyword" in sights.columns:
        return sights
    queries = sights.select("query").distinct().withColumn("keyword", slug("query"))
    return sights.join(queries, "query")


def offer_lifecycle(sights: DataFrame, silver: DataFrame) -> DataFrame:
    per_offer = with_keyword(sights).groupBy("offer_id").agg(
        F.min("search_date").alias("first_date"),
        F.max("search_date").alias("last_date"),
        F.count_distinct("search_date").alias("n_days"),
        F.count_distinct("keyword").alias("n_keywords"),
    )
    return per_offer.join(silver.select("offer_id", F.col("date_created").alias("created")), "offer_id", "left").select(
        "offer_id", "first_date", "last_date", "n_days",
        (F.datediff("last_date", "first_date") + 1).cast("int").alias("span_days"),
        "n_keywords", "created",
    )


def daily_new_and_removed_offers(sights: DataFrame) -> DataFrame:
    """Per keyword and day: offers seen, new, and gone since the keyword's previous day."""
    # (keyword, day, offer) feeds five branches below; it is written once to
    # the shared checkpoint folder so the capture bodies are parsed once.
    session.ensure_checkpoint_dir(sights.sparkSession)
    seen = with_keyword(sights).select("keyword", "search_date", "offer_id").distinct().checkpoint()
    days = seen.select("keyword", "search_date").distinct()
    per_kw = Window.partitionBy("keyword").orderBy("search_date")
    steps = days.select("keyword", "search_date", F.lead("search_date").over(per_kw).alias("next_date"))
    first = seen.groupBy("keyword", "offer_id").agg(F.min("search_date").alias("search_date"))
    n_new = first.groupBy("keyword", "search_date").agg(F.count("*").alias("n_new"))
    n_seen = seen.groupBy("keyword", "search_date").agg(F.count("*").alias("n_seen"))
    # An offer seen on day d is gone on the keyword's next day when it is not seen then.
    candidates = seen.join(steps, ["keyword", "search_date"]).where(F.col("next_date").isNotNull())
    gone = candidates.select("keyword", F.col("next_date").alias("search_date"), "offer_id").join(
        seen, ["keyword", "search_date", "offer_id"], "left_anti"
    ).groupBy("keyword", "search_date").agg(F.count("*").alias("n_gone"))
    out = n_seen.join(n_new, ["keyword", "search_date"], "left").join(gone, ["keyword", "search_date"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "keyword", "search_date", "n_seen",
        F.coalesce("n_new", zero).alias("n_new"), F.coalesce("n_gone", zero).alias("n_gone"),
    )


def offer_versions(sights: DataFrame) -> DataFrame:
    """(offer_id, valid_from, first_seen, n_sightings) per distinct update instant."""
    versions = sights.select(
        "offer_id", "capture_id", "saved_at",
        instant(F.get_json_object("payload", "$.dateActualisation")).alias("valid_from"),
    ).where(F.col("valid_from").isNotNull())
    return versions.groupBy("offer_id", "valid_from").agg(
        F.min("saved_at").alias("first_seen"), F.count_distinct("capture_id").alias("n_sightings")
    )


def version_intervals(versions: DataFrame) -> DataFrame:
    """Validity interval of each version: until the offer's next later version."""
    per_offer = Window.partitionBy("offer_id").orderBy("valid_from")
    return versions.select(
        "offer_id", "valid_from",
        F.lead("valid_from").over(per_offer).alias("valid_to"),
        F.lead("valid_from").over(per_offer).isNull().alias("is_current"),
        "first_seen", "n_sightings",
    )


def offer_version_history(sights: DataFrame) -> DataFrame:
    """One row per offer version (update instant) with its validity interval."""
    return version_intervals(offer_versions(sights))


def offer_field_changes(sights: DataFrame) -> DataFrame:
    """Every top-level field an offer's update added, removed or changed.

    A version's record is its latest saved sighting; it is compared with the
    record of the offer's version before.  Values compare as JSON values, and
    a key that holds null is present.  The update time itself, which always
    differs, is left out.
    """
    dated = sights.withColumn("valid_from", instant(F.get_json_object("payload", "$.dateActualisation")))
    records = dated.where("valid_from is not null").groupBy("offer_id", "valid_from").agg(
        F.max_by("payload", F.struct("saved_at", -F.col("capture_id"))).alias("payload")
    )
    per_offer = Window.partitionBy("offer_id").orderBy("valid_from")
    pairs = records.withColumn("before", F.lag("payload").over(per_offer)).where("before is not null")

    def fields(payload: str) -> Column:
        # Through a variant first: of a repeated key it keeps the last value.
        return F.from_json(F.to_json(F.try_parse_json(payload)), "map<string,variant>")

    sides = pairs.select("offer_id", "valid_from", fields("before").alias("old"), fields("payload").alias("new"))
    keys = F.array_remove(F.array_union(F.map_keys("old"), F.map_keys("new")), "dateActualisation")
    entries = sides.select("offer_id", "valid_from", F.explode(F.transform(keys, lambda key: F.struct(
        key.alias("field"),
        F.to_json(F.try_element_at("old", key)).alias("old_value"),
        F.to_json(F.try_element_at("new", key)).alias("new_value"),
    ))).alias("entry")).select("offer_id", "valid_from", "entry.*")
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("changed")
    return entries.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "offer_id", "valid_from", "field", change.alias("change"), "old_value", "new_value"
    )


def rank_stability(sights: DataFrame) -> DataFrame:
    """Spread of an offer's absolute position in a keyword's result pages."""
    placed = with_keyword(sights.where(valid_range("range"))).select(
        "keyword", "offer_id", "capture_id", "search_date",
        (range_start("range") + F.col("position")).alias("pos"),
    )
    return placed.groupBy("keyword", "offer_id").agg(
        F.count_distinct("capture_id").alias("n_captures"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
        F.min("search_date").alias("first_date"),
        F.max("search_date").alias("last_date"),
    )


def data_quality_daily(sights: DataFrame, codes: DataFrame) -> DataFrame:
    """Daily shares of sighted offers with salary text, employer, postcode and target code."""
    latest = sights.groupBy("search_date", "offer_id").agg(
        F.max_by("payload", F.struct("saved_at", (-F.col("capture_id")).alias("c"))).alias("payload")
    )
    facts = latest.select(
        "search_date",
        F.coalesce(
            clean(F.get_json_object("payload", "$.salaire.libelle")),
            clean(F.get_json_object("payload", "$.salaire.commentaire")),
        ).isNotNull().alias("salary"),
        clean(F.get_json_object("payload", "$.entreprise.nom")).isNotNull().alias("named"),
        clean(F.get_json_object("payload", "$.lieuTravail.codePostal")).isNotNull().alias("postcode"),
        clean(F.get_json_object("payload", "$.romeCode")).alias("rome_code"),
    )
    targets = codes.where(F.col("is_target")).select("rome_code", F.lit(True).alias("target"))
    facts = facts.join(targets, "rome_code", "left")
    daily = facts.groupBy("search_date").agg(
        F.count("*").alias("n_offers"),
        F.count_if("salary").alias("s"),
        F.count_if("named").alias("e"),
        F.count_if("postcode").alias("p"),
        F.count_if(F.col("target").isNotNull()).alias("t"),
    )
    return daily.select(
        "search_date", "n_offers",
        ratio("s", "n_offers").alias("share_salary"),
        ratio("e", "n_offers").alias("share_named"),
        ratio("p", "n_offers").alias("share_postcode"),
        ratio("t", "n_offers").alias("share_target_code"),
    )


def payload_entries(sights: DataFrame) -> DataFrame:
    """Top-level (field, value) pairs of every sighted payload.

    Values are variants, so a string ``"1"`` and a number ``1`` stay
    different and ``value_json`` is a canonical text (object keys sorted).
    """
    entries = sights.select(
        "search_date", F.explode(F.from_json("payload", "map<string,variant>")).alias("field", "value")
    )
    return entries.select(
        "search_date", "field",
        F.is_variant_null("value").alias("is_null"),
        F.to_json("value").alias("value_json"),
    )


def schema_drift_daily(sights: DataFrame) -> DataFrame:
    """When each top-level payload key was first and last present."""
    keys = sights.select("search_date", F.explode(F.json_object_keys("payload")).alias("field"))
    daily = keys.groupBy("field", "search_date").agg(F.count("*").alias("n"))
    return daily.groupBy("field").agg(
        F.min("search_date").alias("first_date"),
        F.max("search_date").alias("last_date"),
        F.count("*").alias("n_days"),
        F.sum("n").alias("n_sightings"),
    )


def profile_fields(sights: DataFrame) -> DataFrame:
    """Presence, null and distinct-value counts of every top-level payload key.

    One pass: each payload is exploded with its position, so it contributes
    exactly one row at position 0 (or one keyless row when it is empty or
    not an object), and the payload total is the sum of those first rows
    over the per-key groups.  The closing window runs over one row per
    distinct key, not over the payloads.  Values are told apart by digest, so
    long texts are not shuffled.
    """
    entries = sights.select(
        F.posexplode_outer(F.from_json("payload", "map<string,variant>")).alias("pos", "field", "value")
    )
    per_field = entries.groupBy("field").agg(
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("n_first"),
        F.count("*").alias("n_present"),
        F.count_if(F.is_variant_null("value")).alias("n_null"),
        F.count_distinct(F.when(~F.is_variant_null("value"), F.md5(F.to_json("value")))).alias("n_distinct"),
    )
    all_keys = Window.partitionBy()
    return per_field.select(
        "field", F.sum("n_first").over(all_keys).alias("n_payloads"), "n_present", "n_null", "n_distinct"
    ).where(F.col("field").isNotNull())


def approx_distinct_offers_by_keyword_day(sights: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct offers per keyword and day from mergeable sketches.

    The sketch counts exactly while a group is small and stays within about
    2% (three standard errors) beyond, whatever the group's size.
    """
    kw = with_keyword(sights)
    return kw.groupBy("keyword", "search_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("offer_id", lg_k)).alias("approx_offers")
    )


# --- reference SQL (DuckDB) ------------------------------------------------

KEYWORD_SIGHTINGS_CTE = SILVER_CTE + """,
kw_sightings AS (SELECT *, """ + SLUG_SQL.format(q="query") + """ AS keyword FROM sightings)"""

OFFER_LIFECYCLE_SQL = "WITH " + KEYWORD_SIGHTINGS_CTE + """
SELECT k.offer_id, min(k.search_date) AS first_date, max(k.search_date) AS last_date,
       count(DISTINCT k.search_date) AS n_days,
       (date_diff('day', min(k.search_date), max(k.search_date)) + 1)::INTEGER AS span_days,
       count(DISTINCT k.keyword) AS n_keywords, any_value(s.date_created) AS created
FROM kw_sightings k JOIN silver s USING (offer_id)
GROUP BY k.offer_id"""

DAILY_NEW_AND_REMOVED_OFFERS_SQL = "WITH " + KEYWORD_SIGHTINGS_CTE + """,
seen AS (SELECT DISTINCT keyword, search_date, offer_id FROM kw_sightings),
days AS (
  SELECT keyword, search_date, lag(search_date) OVER (PARTITION BY keyword ORDER BY search_date) AS prev_date
  FROM (SELECT DISTINCT keyword, search_date FROM seen)
),
firsts AS (SELECT keyword, offer_id, min(search_date) AS first_date FROM seen GROUP BY ALL)
SELECT d.keyword, d.search_date,
       (SELECT count(*) FROM seen s WHERE s.keyword = d.keyword AND s.search_date = d.search_date) AS n_seen,
       (SELECT count(*) FROM firsts f WHERE f.keyword = d.keyword AND f.first_date = d.search_date) AS n_new,
       (SELECT count(*) FROM seen p WHERE p.keyword = d.keyword AND p.search_date = d.prev_date
          AND NOT EXISTS (SELECT 1 FROM seen c WHERE c.keyword = d.keyword AND c.search_date = d.search_date
                          AND c.offer_id = p.offer_id)) AS n_gone
FROM days d"""

OFFER_VERSION_HISTORY_SQL = "WITH " + SIGHTINGS_CTE + """,
versions AS (
  SELECT offer_id, TRY_CAST(trim(payload ->> 'dateActualisation') AS TIMESTAMPTZ) AS valid_from,
         min(saved_at) AS first_seen, count(DISTINCT capture_id) AS n_sightings
  FROM sightings WHERE TRY_CAST(trim(payload ->> 'dateActualisation') AS TIMESTAMPTZ) IS NOT NULL
  GROUP BY ALL
)
SELECT offer_id, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
       first_seen, n_sightings
FROM versions WINDOW w AS (PARTITION BY offer_id ORDER BY valid_from)"""

RANK_STABILITY_SQL = "WITH " + KEYWORD_SIGHTINGS_CTE + """
SELECT keyword, offer_id, count(DISTINCT capture_id) AS n_captures,
       min(TRY_CAST(split_part("range", '-', 1) AS BIGINT) + position) AS min_pos,
       max(TRY_CAST(split_part("range", '-', 1) AS BIGINT) + position) AS max_pos,
       min(search_date) AS first_date, max(search_date) AS last_date
FROM kw_sightings WHERE regexp_full_match("range", '[0-9]+-[0-9]+')
GROUP BY keyword, offer_id"""

DATA_QUALITY_DAILY_SQL = "WITH " + SIGHTINGS_CTE + """,
latest AS (
  SELECT search_date, offer_id, arg_max(payload, (saved_at, -capture_id)) AS payload
  FROM sightings GROUP BY ALL
),
facts AS (
  SELECT search_date,
         COALESCE(NULLIF(trim(payload -> 'salaire' ->> 'libelle'), ''), NULLIF(trim(payload -> 'salaire' ->> 'commentaire'), '')) IS NOT NULL AS salary,
         NULLIF(trim(payload -> 'entreprise' ->> 'nom'), '') IS NOT NULL AS named,
         NULLIF(trim(payload -> 'lieuTravail' ->> 'codePostal'), '') IS NOT NULL AS postcode,
         NULLIF(trim(payload ->> 'romeCode'), '') IN (SELECT rome_code FROM occupation_codes WHERE is_target) AS target
  FROM latest
)
SELECT search_date, count(*) AS n_offers,
       count(*) FILTER (WHERE salary)::DOUBLE / count(*) AS share_salary,
       count(*) FILTER (WHERE named)::DOUBLE / count(*) AS share_named,
       count(*) FILTER (WHERE postcode)::DOUBLE / count(*) AS share_postcode,
       count(*) FILTER (WHERE COALESCE(target, false))::DOUBLE / count(*) AS share_target_code
FROM facts GROUP BY search_date"""

SCHEMA_DRIFT_DAILY_SQL = "WITH " + SIGHTINGS_CTE + """,
keys AS (SELECT search_date, unnest(json_keys(payload)) AS field FROM sightings)
SELECT field, min(search_date) AS first_date, max(search_date) AS last_date,
       count(DISTINCT search_date) AS n_days, count(*) AS n_sightings
FROM keys GROUP BY field"""
