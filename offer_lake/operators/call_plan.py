"""Which search pages to call on the next day, the most promising first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offer_lake.functions.text import range_start, slug, valid_range
from offer_lake.operators.captures import PAGE_SIZE, PLAN_PAGES_CTE, cut_pages, latest_totals
from offer_lake.operators.offers import SIGHTINGS_CTE, sightings
from offer_lake.operators.ordering import rank_within


def next_day_call_plan(captures: DataFrame, max_pages: int | None = None, max_calls: int | None = None) -> DataFrame:
    """Every result page of every keyword for the day after the last capture, in the order to call them.

    A page is worth the offers it is expected to bring for the first time:
    as many as its past calls brought on average, or, without past calls,
    those of the same page of all keywords.  ``max_pages`` limits the pages of
    a keyword, ``max_calls`` the calls of the day.
    """
    pages = cut_pages(latest_totals(captures, "slug"), PAGE_SIZE, max_pages)
    page = (F.floor(range_start("range") / PAGE_SIZE) * PAGE_SIZE).cast("bigint")
    calls = captures.where(F.col("status_code").isin(200, 206) & valid_range("range")).select(
        "capture_id", slug("query").alias("slug"), page.alias("page_start")
    ).dropDuplicates(["capture_id"])
    first = sightings(captures).groupBy("offer_id").agg(F.min(F.struct("saved_at", "capture_id")).alias("first"))
    brought = first.groupBy(F.col("first.capture_id").alias("capture_id")).agg(F.count("*").alias("n_new"))
    past = calls.join(brought, "capture_id", "left").groupBy("slug", "page_start").agg(
        F.count("*").alias("n_calls"), F.coalesce(F.sum("n_new"), F.lit(0)).alias("n_new")
    )
    elsewhere = past.groupBy("page_start").agg((F.sum("n_new") / F.sum("n_calls")).alias("usual"))
    expected = F.coalesce(F.col("n_new") / F.col("n_calls"), "usual", F.lit(0.0))
    valued = pages.join(past, ["slug", "page_start"], "left").join(elsewhere, "page_start", "left").select(
        "slug", "range", "page_start", F.coalesce("n_calls", F.lit(0)).alias("n_calls"), F.coalesce("n_new", F.lit(0)).alias("n_new"),
        expected.alias("expected_new"), (-expected).alias("worth"),
    )
    ranked = rank_within(valued, group=[], order=["worth", "slug", "page_start"], out="place")
    next_day = F.date_add(captures.agg(F.max("search_date")).scalar(), 1)
    plan = ranked.select(
        next_day.alias("search_date"), "slug", "range", "page_start", "n_calls", "n_new", "expected_new", (F.col("place") + 1).alias("call_no")
    )
    return plan if max_calls is None else plan.where(F.col("call_no") <= max_calls)


# --- reference SQL (DuckDB) ------------------------------------------------

NEXT_DAY_CALL_PLAN_SQL = "WITH " + PLAN_PAGES_CTE + "," + SIGHTINGS_CTE.replace("\ncap AS", "\ncap2 AS").replace("FROM cap\n", "FROM cap2\n") + """,
totals AS (
  SELECT slug, arg_max(total, (saved_at, capture_id)) AS total FROM log WHERE total IS NOT NULL GROUP BY slug
),
wanted AS (SELECT slug, total, unnest(range(0, total, 150)) AS page_start FROM totals WHERE total > 0),
calls AS (
  SELECT c.capture_id, g.slug, (split_part(c."range", '-', 1)::BIGINT // 150) * 150 AS page_start
  FROM cap c JOIN log g USING (capture_id)
  WHERE c.status_code IN (200, 206) AND regexp_full_match(c."range", '[0-9]+-[0-9]+')
),
firsts AS (SELECT offer_id, arg_min(capture_id, (saved_at, capture_id)) AS capture_id FROM sightings GROUP BY offer_id),
past AS (
  SELECT slug, page_start, count(DISTINCT c.capture_id) AS n_calls, count(offer_id) AS n_new
  FROM calls c LEFT JOIN firsts f USING (capture_id) GROUP BY slug, page_start
),
usual AS (SELECT page_start, sum(n_new) / sum(n_calls) AS usual FROM past GROUP BY page_start),
valued AS (
  SELECT w.slug, w.page_start || '-' || least(w.page_start + 149, w.total - 1) AS "range", w.page_start,
         COALESCE(n_calls, 0) AS n_calls, COALESCE(n_new, 0) AS n_new, COALESCE(n_new / n_calls, usual, 0)::DOUBLE AS expected_new
  FROM wanted w LEFT JOIN past USING (slug, page_start) LEFT JOIN usual USING (page_start)
)
SELECT (SELECT max(search_date) + 1 FROM captures) AS search_date, *,
       row_number() OVER (ORDER BY expected_new DESC, slug, page_start) AS call_no
FROM valued"""
