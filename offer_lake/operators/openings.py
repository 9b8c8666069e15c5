"""How long offers stay open, from sightings and detail fetches together.

An offer is *known open* whenever a search returned it or its detail record
was fetched with status 200.  A fetch answered with 404 after the last such
time withdraws it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offer_lake.operators.offers import SILVER_CTE

DAY_MICROS = 86_400_000_000


def last_known_open(silver: DataFrame, details: DataFrame, *also: str) -> DataFrame:
    """(offer_id, first_seen, last_open) of every silver offer, and its columns ``also``."""
    fetched = details.where("status_code = 200").groupBy("offer_id").agg(F.max("fetched_at").alias("fetched"))
    return silver.select("offer_id", "first_seen", "last_seen", *also).join(fetched, "offer_id", "left").select(
        "offer_id", "first_seen", F.greatest("last_seen", "fetched").alias("last_open"), *also
    )


def open_offers_daily(silver: DataFrame, details: DataFrame) -> DataFrame:
    """Offers and positions open on each day, per occupation code (null code kept).

    An offer counts from its creation or first sighting, whichever is
    earlier, to the last day it is known open, gaps included.  Days before
    the first sighting of all offers are left out.  Only the days on which
    the numbers move are aggregated, as steps up and down, so the work does
    not grow with how long offers stay open.
    """
    spans = last_known_open(silver, details, "rome_code", "date_created", "positions").select(
        "rome_code", F.coalesce("positions", F.lit(1)).alias("positions"),
        F.to_date(F.least("date_created", "first_seen")).alias("opened"), F.to_date("last_open").alias("closed"),
    )
    begin = silver.agg(F.to_date(F.min("first_seen"))).scalar()
    steps = spans.withColumn("begin", begin).select("rome_code", F.explode(F.array(
        F.struct(
            F.greatest("opened", "begin").alias("day"), F.lit(1).alias("offers"), F.col("positions"),
            (F.col("opened") >= F.col("begin")).cast("int").alias("opened"),
        ),
        F.struct(
            F.date_add("closed", 1).alias("day"), F.lit(-1).alias("offers"),
            (-F.col("positions")).alias("positions"), F.lit(0).alias("opened"),
        ),
    )).alias("step")).select("rome_code", "step.*")
    moves = steps.groupBy("rome_code", "day").agg(
        F.sum("offers").alias("offers"), F.sum("positions").alias("positions"), F.sum("opened").alias("opened")
    )
    by_day = Window.partitionBy("rome_code").orderBy("day")
    levels = moves.select(
        "rome_code", F.col("day").alias("since"), F.col("opened").alias("n_opened"),
        F.sum("offers").over(by_day).alias("n_open"), F.sum("positions").over(by_day).alias("n_positions"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("until"),
    ).where("n_open > 0")
    days = levels.withColumn("day", F.explode(F.sequence("since", "until")))
    return days.select(
        "day", "rome_code", "n_open", "n_positions",
        F.when(F.col("day") == F.col("since"), F.col("n_opened")).otherwise(0).alias("n_opened"),
    )


def offer_survival_curve(silver: DataFrame, details: DataFrame) -> DataFrame:
    """Share of offers still open after so many days, per occupation code.

    The Kaplan-Meier estimate: offers not yet withdrawn count as at risk for
    as long as they are known open.  One row per code and duration at which
    an offer was withdrawn.
    """
    gone = details.where("status_code = 404").select("offer_id", "fetched_at")
    ended = last_known_open(silver, details, "rome_code").join(gone, "offer_id", "left").groupBy("offer_id").agg(
        F.any_value("rome_code").alias("rome_code"), F.any_value("first_seen").alias("first_seen"),
        F.any_value("last_open").alias("last_open"),
        F.min(F.when(F.col("fetched_at") > F.col("last_open"), F.col("fetched_at"))).alias("withdrawn"),
    )
    lasted = F.unix_micros(F.coalesce("withdrawn", "last_open")) - F.unix_micros("first_seen")
    per_length = ended.select("rome_code", F.floor(lasted / DAY_MICROS).cast("int").alias("days"), "withdrawn").groupBy(
        "rome_code", "days"
    ).agg(F.count("*").alias("n"), F.count("withdrawn").alias("n_withdrawn"))
    longest_first = Window.partitionBy("rome_code").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("rome_code").orderBy("days")
    at_risk = per_length.withColumn("n_at_risk", F.sum("n").over(longest_first)).where("n_withdrawn > 0")
    stay = 1 - F.col("n_withdrawn") / F.col("n_at_risk")
    return at_risk.select(
        "rome_code", "days", "n_at_risk", "n_withdrawn", F.product(stay).over(shortest_first).alias("survival")
    )


# --- reference SQL (DuckDB) ------------------------------------------------

KNOWN_OPEN_CTE = SILVER_CTE + """,
known_open AS (
  SELECT s.offer_id, s.rome_code, s.date_created, s.first_seen, coalesce(s.positions, 1) AS positions,
         greatest(s.last_seen, max(d.fetched_at)) AS last_open
  FROM silver s LEFT JOIN offer_details d ON d.offer_id = s.offer_id AND d.status_code = 200
  GROUP BY s.offer_id, s.rome_code, s.date_created, s.first_seen, s.last_seen, s.positions
)"""

OPEN_OFFERS_DAILY_SQL = "WITH " + KNOWN_OPEN_CTE + """,
spans AS (
  SELECT rome_code, positions, CAST(last_open AS DATE) AS closed,
         CAST(least(timezone('UTC', date_created), first_seen) AS DATE) AS opened FROM known_open
),
days AS (
  SELECT rome_code, positions, opened, CAST(unnest(generate_series(opened, closed, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
)
SELECT day, rome_code, count(*) AS n_open, sum(positions)::BIGINT AS n_positions,
       count(*) FILTER (WHERE opened = day) AS n_opened
FROM days WHERE day >= (SELECT CAST(min(first_seen) AS DATE) FROM known_open)
GROUP BY day, rome_code"""

OFFER_SURVIVAL_CURVE_SQL = "WITH " + KNOWN_OPEN_CTE + """,
ended AS (
  SELECT k.offer_id, k.rome_code, k.first_seen, k.last_open, min(d.fetched_at) AS withdrawn
  FROM known_open k LEFT JOIN offer_details d
    ON d.offer_id = k.offer_id AND d.status_code = 404 AND d.fetched_at > k.last_open
  GROUP BY ALL
),
lengths AS (
  SELECT rome_code, withdrawn IS NOT NULL AS gone,
         CAST(floor((epoch_us(coalesce(withdrawn, last_open)) - epoch_us(first_seen)) / 86400000000) AS INTEGER) AS days
  FROM ended
),
steps AS (
  SELECT w.rome_code, w.days, w.n_withdrawn,
         (SELECT count(*) FROM lengths l WHERE l.rome_code IS NOT DISTINCT FROM w.rome_code AND l.days >= w.days) AS n_at_risk
  FROM (SELECT rome_code, days, count(*) AS n_withdrawn FROM lengths WHERE gone GROUP BY ALL) w
)
SELECT rome_code, days, n_at_risk, n_withdrawn,
       product(1 - n_withdrawn / n_at_risk) OVER (PARTITION BY rome_code ORDER BY days) AS survival
FROM steps"""
