"""Operators over the capture log: one exchange with the search API per row.

Copies of a capture row share its ``capture_id``; every operator here first
projects the few columns it needs and only then folds copies, so the
shuffle that removes them never carries response bodies it does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offer_lake.functions import http as H
from offer_lake.functions import json as J
from offer_lake.functions.text import SLUG_SQL, slug, valid_range
from offer_lake.operators.offers import sightings
from offer_lake.operators.ordering import previous_in_group

# Manifest constants written into every metadata document.
SOURCE = "offres_api"
ENDPOINT = "https://api.jobsearch.example/v2/offres/search"


def distinct_by_capture(df: DataFrame) -> DataFrame:
    """Fold copies of a capture (same ``capture_id``, identical rows)."""
    return df.dropDuplicates(["capture_id"])


def batch_dir(search_date: Column, slug_col: Column, range_col: Column) -> Column:
    """Landing directory of a capture below a landing root; null for an unsafe range."""
    return F.when(
        valid_range(range_col),
        F.concat(
            F.lit("offres_api/offres/search_date="),
            F.date_format(search_date, "yyyy-MM-dd"),
            F.lit("/query="),
            slug_col,
            F.lit("/range="),
            range_col,
        ),
    )


def result_count(body: Column) -> Column:
    """Length of ``resultats``; 0 when the object lacks it; null otherwise."""
    return J.once(J.body_fields(body), lambda f: F.when(f["is_object"] & ~f["has_results"], 0).otherwise(f["n_results"]))


def landing_partitions(captures: DataFrame) -> DataFrame:
    """Slug and landing directory of every capture, with directory collisions."""
    base = distinct_by_capture(captures.select("capture_id", "query", "range", "search_date"))
    base = base.withColumn("slug", slug("query"))
    base = base.withColumn("batch_dir", batch_dir(F.col("search_date"), F.col("slug"), F.col("range")))
    counts = (
        base.where(F.col("batch_dir").isNotNull())
        .groupBy("batch_dir")
        .agg(F.count("*").alias("n_same_dir"))
    )
    return base.join(counts, "batch_dir", "left").select(
        "capture_id", "slug", "batch_dir", "n_same_dir"
    )


def request_audit(captures: DataFrame) -> DataFrame:
    """Request log with decoded parameters and no authorization header."""
    base = distinct_by_capture(captures.select("capture_id", "method", "url", "request_headers"))
    return base.select(
        "capture_id",
        "method",
        "url",
        H.url_params("url").alias("params"),
        H.first_value_map(H.without_header("request_headers", "authorization")).alias("headers"),
    )


def capture_metadata(captures: DataFrame) -> DataFrame:
    """The nine-field manifest of each capture.

    The body is reduced to its result count before copies are folded, so
    the shuffle carries a few small columns instead of response bodies.
    """
    facts = captures.select(
        "capture_id",
        F.lit(SOURCE).alias("source"),
        F.lit(ENDPOINT).alias("endpoint"),
        "query",
        "range",
        "status_code",
        H.header("response_headers", "content-range").alias("content_range"),
        H.header("response_headers", "accept-range").alias("accept_range"),
        result_count(F.col("body")).alias("result_count"),
        "saved_at",
    )
    return distinct_by_capture(facts)


def header_log(captures: DataFrame) -> DataFrame:
    """Typed paging and rate-limit headers per capture."""
    base = distinct_by_capture(
        captures.select("capture_id", "query", "saved_at", "status_code", "response_headers")
    )
    cr = H.header("response_headers", "content-range")
    return base.select(
        "capture_id",
        "query",
        "saved_at",
        "status_code",
        H.content_range_part(cr, 1).alias("first_pos"),
        H.content_range_part(cr, 2).alias("last_pos"),
        H.content_range_part(cr, 3).alias("total"),
        H.to_int(H.header("response_headers", "accept-range")).alias("page_limit"),
        *[
            H.to_int(H.header("response_headers", name)).alias(col)
            for col, name in H.RATE_LIMIT_HEADERS.items()
        ],
    )


def credential_exposure_audit(captures: DataFrame) -> DataFrame:
    """Captures whose stored request or response still carries credentials."""
    base = distinct_by_capture(
        captures.select("capture_id", "url", "request_headers", "response_headers")
    )
    found = base.select(
        "capture_id",
        (H.count_headers("request_headers", "authorization") > 0).alias("has_auth_header"),
        H.count_headers("response_headers", "set-cookie").cast("int").alias("n_cookies"),
        F.coalesce(F.lower("url").rlike("bearer|access_token"), F.lit(False)).alias("token_in_url"),
    )
    return found.where(F.col("has_auth_header") | (F.col("n_cookies") > 0) | F.col("token_in_url"))


def capture_error_rate(captures: DataFrame) -> DataFrame:
    """Daily health of collection: errors, empty, malformed and result-less bodies."""
    facts = distinct_by_capture(captures.select("capture_id", "search_date", "status_code", J.body_fields(F.col("body")).alias("body")))
    flagged = facts.select(
        "search_date",
        (F.col("status_code") >= 400).alias("error"),
        F.coalesce((F.col("status_code") == 204) | (F.col("body.n_results") == 0), F.lit(False)).alias("empty"),
        ((F.col("status_code") < 400) & ~F.col("body.is_object")).alias("malformed"),
        ((F.col("status_code") < 400) & F.col("body.is_object") & F.col("body.n_results").isNull()).alias("no_results"),
    )
    return flagged.groupBy("search_date").agg(
        F.count("*").alias("n_captures"),
        F.count_if("error").alias("n_error"),
        F.count_if("empty").alias("n_empty"),
        F.count_if("malformed").alias("n_malformed"),
        F.count_if("no_results").alias("n_no_results"),
    )


def rate_limit_pressure(captures: DataFrame) -> DataFrame:
    """Captures, throttled responses and remaining budget per UTC hour of day."""
    log = header_log(captures)
    hourly = log.groupBy(F.hour("saved_at").alias("hour_utc")).agg(
        F.count("*").alias("n_captures"),
        F.count_if(F.col("status_code") == 429).alias("n_throttled"),
        F.min("remaining").alias("min_remaining"),
        F.avg("remaining").alias("avg_remaining"),
    )
    return hourly.select(
        "hour_utc",
        "n_captures",
        "n_throttled",
        (F.col("n_throttled") / F.col("n_captures")).alias("share_throttled"),
        "min_remaining",
        "avg_remaining",
    )


def page_limit_stability(captures: DataFrame) -> DataFrame:
    """Is the advertised page limit stable?  Per keyword slug."""
    ok = captures.where(F.col("status_code").isin(200, 206))
    log = header_log(ok).withColumn("slug", slug("query"))
    return log.groupBy("slug").agg(
        F.count("*").alias("n_captures"),
        F.min("page_limit").alias("min_limit"),
        F.max("page_limit").alias("max_limit"),
        F.count_distinct("page_limit").alias("n_distinct"),
        F.count_if(F.col("page_limit").isNull()).alias("n_missing"),
    )


def total_drift(captures: DataFrame) -> DataFrame:
    """Change of the advertised total from the keyword's previous capture."""
    log = header_log(captures).where(F.col("total").isNotNull()).withColumn("slug", slug("query"))
    ordered = previous_in_group(
        log.select("slug", "capture_id", "saved_at", "total"),
        group=["slug"],
        order=["saved_at", "capture_id"],
        value="total",
        out="prev_total",
    )
    return ordered.select(
        "slug",
        "capture_id",
        "saved_at",
        "total",
        "prev_total",
        (F.col("total") - F.col("prev_total")).alias("change"),
        F.hour("saved_at").alias("hour_utc"),
    )


PAGE_SIZE = 150


def latest_totals(captures: DataFrame, *keys: str) -> DataFrame:
    """(keys, total): the advertised total of the latest capture that has one; ``slug`` is among the possible keys."""
    total = H.content_range_part(H.header("response_headers", "content-range"), 3)
    advertised = captures.select("query", "search_date", F.struct("saved_at", "capture_id").alias("age"), total.alias("total"))
    return (
        advertised.where(F.col("total").isNotNull()).withColumn("slug", slug("query"))
        .groupBy(*keys).agg(F.max_by("total", "age").alias("total"))
    )


def cut_pages(totals: DataFrame, page_size: int = PAGE_SIZE, max_pages: int | None = None) -> DataFrame:
    """``totals`` with a row for each page (``page_start``, ``range``) that covers a total, at most ``max_pages`` of each."""
    size = F.lit(page_size).cast("bigint")
    last = F.col("total") - 1
    if max_pages is not None:
        last = F.least(last, size * max_pages - 1)
    starts = F.when(last >= 0, F.sequence(F.lit(0).cast("bigint"), last, size))
    return totals.withColumn("page_start", F.explode(starts)).withColumn(
        "range", F.concat_ws("-", F.col("page_start"), F.least(F.col("page_start") + size - 1, F.col("total") - 1))
    )


def plan_pages(captures: DataFrame, page_size: int = PAGE_SIZE, max_pages: int | None = None) -> DataFrame:
    """Page ranges covering each day's advertised total per keyword.

    The total is the one of the latest capture of that day and keyword that
    advertises one; ``max_pages`` limits the pages of each keyword and day.
    ``landed`` tells whether a single 200 or 206 capture of that day and
    keyword asked for the whole page: ordered by start, the captured ranges
    up to a page reach beyond its end.
    """
    pages = cut_pages(latest_totals(captures, "search_date", "slug"), page_size, max_pages)
    first, last = (F.substring_index("range", "-", side).try_cast("decimal(38,0)") for side in (1, -1))
    captured = (
        captures.where(F.col("status_code").isin(200, 206) & valid_range("range"))
        .select("search_date", "query", first.alias("start"), last.alias("end"))
        .groupBy("search_date", "query", "start").agg(F.max("end").alias("end"))
        .select("search_date", slug("query").alias("slug"), "start", "end", F.lit(False).alias("planned"))
    )
    up_to_here = Window.partitionBy("search_date", "slug").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    planned = pages.select("*", F.col("page_start").cast("decimal(38,0)").alias("start"), F.lit(True).alias("planned"))
    reached = planned.unionByName(captured, allowMissingColumns=True).withColumn("reached", F.max("end").over(up_to_here))
    return reached.where("planned").select(
        "search_date", "slug", "range", "page_start", "total",
        F.coalesce(F.col("reached") >= F.substring_index("range", "-", -1).cast("decimal(38,0)"), F.lit(False)).alias("landed"),
    )


def daily_capture_completeness(captures: DataFrame) -> DataFrame:
    """Planned against landed pages per keyword and day."""
    pages = plan_pages(captures)
    return pages.groupBy("search_date", "slug").agg(
        F.count("*").alias("pages_needed"),
        F.count_if("landed").alias("pages_landed"),
        F.first("total").alias("total"),
    ).select(
        "search_date",
        "slug",
        "pages_needed",
        "pages_landed",
        (F.col("pages_needed") == F.col("pages_landed")).alias("complete"),
        "total",
    )


def _normal_json(text: Column) -> Column:
    """Canonical text of a JSON value: equal values give equal text."""
    return F.to_json(F.try_parse_json(text))


def duplicate_ids_within_page(captures: DataFrame) -> DataFrame:
    """Offer ids repeated inside one response page."""
    from offer_lake.operators.offers import elements

    grouped = elements(captures).groupBy("capture_id", "offer_id").agg(
        F.count_distinct("position").alias("n_occurrences"),
        F.count_distinct(_normal_json(F.col("element"))).alias("n_payloads"),
    )
    return grouped.where(F.col("n_occurrences") >= 2).select(
        "capture_id",
        "offer_id",
        F.col("n_occurrences").cast("int").alias("n_occurrences"),
        (F.col("n_payloads") == 1).alias("same_payload"),
    )


def page_overwrite_diff(captures: DataFrame) -> DataFrame:
    """Offers added, removed or changed between consecutive captures of a page."""
    base = distinct_by_capture(
        captures.select(
            "capture_id", "query", "range", "search_date", "saved_at",
            J.results(F.col("body")).isNotNull().alias("has_array"),
        )
    ).where("has_array")
    base = base.withColumn(
        "batch_dir", batch_dir(F.col("search_date"), slug("query"), F.col("range"))
    ).where(F.col("batch_dir").isNotNull())
    per_dir = Window.partitionBy("batch_dir").orderBy("saved_at", "capture_id")
    pairs = base.select(
        "batch_dir", "capture_id", F.lag("capture_id").over(per_dir).alias("prev_capture_id")
    ).where(F.col("prev_capture_id").isNotNull())
    s = sightings(captures).select("capture_id", "offer_id", _normal_json(F.col("payload")).alias("doc"))
    later = s.join(pairs, "capture_id").select("batch_dir", "capture_id", "prev_capture_id", "offer_id", F.col("doc").alias("new_doc"), F.lit(True).alias("in_new"))
    earlier = s.withColumnRenamed("capture_id", "prev_capture_id").join(pairs, "prev_capture_id").select(
        "batch_dir", "capture_id", "prev_capture_id", "offer_id", F.col("doc").alias("old_doc"), F.lit(True).alias("in_old")
    )
    both = later.join(earlier, ["batch_dir", "capture_id", "prev_capture_id", "offer_id"], "full")
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(~F.col("new_doc").eqNullSafe(F.col("old_doc")), "changed")
    )
    return both.select(
        "batch_dir", "capture_id", "prev_capture_id", "offer_id", change.alias("change")
    ).where(F.col("change").isNotNull())


# --- reference SQL (DuckDB) ------------------------------------------------


def _header_sql(name: str, headers: str = "response_headers") -> str:
    return f"(list_filter({headers}, lambda h: lower(h.name) = '{name}'))[1].value"


def _int_sql(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({expr}) AS INTEGER) END"


_CR = _header_sql("content-range")
_CR_PATTERN = "'^(?:\\w+ )?(\\d+)-(\\d+)(?:/(\\d+))?$'"


def _cr_part(i: int) -> str:
    return f"CASE WHEN regexp_matches({_CR}, {_CR_PATTERN}) THEN TRY_CAST(NULLIF(regexp_extract({_CR}, {_CR_PATTERN}, {i}), '') AS BIGINT) END"


DISTINCT_CAPTURES_CTE = """
cap AS (SELECT DISTINCT ON (capture_id) * FROM captures)"""

RESULT_COUNT_SQL = (
    "CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN "
    "CASE WHEN json_type(body, '$.resultats') = 'ARRAY' THEN json_array_length(body, '$.resultats')::INTEGER "
    "WHEN NOT list_contains(json_keys(body), 'resultats') THEN 0 END END"
)

CAPTURE_METADATA_SQL = "WITH " + DISTINCT_CAPTURES_CTE + f"""
SELECT capture_id, 'offres_api' AS source, 'https://api.jobsearch.example/v2/offres/search' AS endpoint,
       query, "range", status_code, {_CR} AS content_range, {_header_sql('accept-range')} AS accept_range,
       {RESULT_COUNT_SQL} AS result_count, saved_at
FROM cap"""

HEADER_LOG_CTE = DISTINCT_CAPTURES_CTE + f""",
log AS (
  SELECT capture_id, query, saved_at, status_code,
         {_cr_part(1)} AS first_pos, {_cr_part(2)} AS last_pos, {_cr_part(3)} AS total,
         {_int_sql(_header_sql('accept-range'))} AS page_limit,
         {_int_sql(_header_sql('x-ratelimit-burst-capacity-clientidlimiter'))} AS burst_capacity,
         {_int_sql(_header_sql('x-ratelimit-remaining-clientidlimiter'))} AS remaining,
         {_int_sql(_header_sql('x-ratelimit-replenish-rate-clientidlimiter'))} AS replenish_rate,
         {_int_sql(_header_sql('x-ratelimit-requested-tokens-clientidlimiter'))} AS requested_tokens,
         {SLUG_SQL.format(q='query')} AS slug
  FROM cap
)"""

HEADER_LOG_SQL = "WITH " + HEADER_LOG_CTE + """
SELECT capture_id, query, saved_at, status_code, first_pos, last_pos, total, page_limit,
       burst_capacity, remaining, replenish_rate, requested_tokens
FROM log"""

CREDENTIAL_EXPOSURE_AUDIT_SQL = "WITH " + DISTINCT_CAPTURES_CTE + """,
found AS (
  SELECT capture_id,
         len(list_filter(request_headers, lambda h: lower(h.name) = 'authorization')) > 0 AS has_auth_header,
         COALESCE(len(list_filter(response_headers, lambda h: lower(h.name) = 'set-cookie')), 0)::INTEGER AS n_cookies,
         COALESCE(regexp_matches(lower(url), 'bearer|access_token'), false) AS token_in_url
  FROM cap
)
SELECT * FROM found WHERE has_auth_header OR n_cookies > 0 OR token_in_url"""

CAPTURE_ERROR_RATE_SQL = "WITH " + DISTINCT_CAPTURES_CTE + """,
flags AS (
  SELECT search_date, status_code,
         json_valid(body) AND json_type(body) = 'OBJECT' AS is_object,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.resultats') = 'ARRAY'
              THEN json_array_length(body, '$.resultats') END AS n_results
  FROM cap
)
SELECT search_date, count(*) AS n_captures,
       count(*) FILTER (WHERE status_code >= 400) AS n_error,
       count(*) FILTER (WHERE status_code = 204 OR n_results = 0) AS n_empty,
       count(*) FILTER (WHERE status_code < 400 AND NOT COALESCE(is_object, false)) AS n_malformed,
       count(*) FILTER (WHERE status_code < 400 AND COALESCE(is_object, false) AND n_results IS NULL) AS n_no_results
FROM flags GROUP BY search_date"""

RATE_LIMIT_PRESSURE_SQL = "WITH " + HEADER_LOG_CTE + """
SELECT hour(saved_at AT TIME ZONE 'UTC')::INTEGER AS hour_utc, count(*) AS n_captures,
       count(*) FILTER (WHERE status_code = 429) AS n_throttled,
       (count(*) FILTER (WHERE status_code = 429))::DOUBLE / count(*) AS share_throttled,
       min(remaining) AS min_remaining, avg(remaining) AS avg_remaining
FROM log GROUP BY 1"""

PAGE_LIMIT_STABILITY_SQL = "WITH " + HEADER_LOG_CTE + """
SELECT slug, count(*) AS n_captures, min(page_limit) AS min_limit, max(page_limit) AS max_limit,
       count(DISTINCT page_limit) AS n_distinct, count(*) FILTER (WHERE page_limit IS NULL) AS n_missing
FROM log WHERE status_code IN (200, 206) GROUP BY slug"""

TOTAL_DRIFT_SQL = "WITH " + HEADER_LOG_CTE + """,
ordered AS (
  SELECT slug, capture_id, saved_at, total,
         lag(total) OVER (PARTITION BY slug ORDER BY saved_at, capture_id) AS prev_total
  FROM log WHERE total IS NOT NULL
)
SELECT slug, capture_id, saved_at, total, prev_total, total - prev_total AS change,
       hour(saved_at AT TIME ZONE 'UTC')::INTEGER AS hour_utc
FROM ordered"""

LANDING_PARTITIONS_SQL = "WITH " + DISTINCT_CAPTURES_CTE + f""",
dirs AS (
  SELECT capture_id, {SLUG_SQL.format(q='query')} AS slug,
         CASE WHEN regexp_full_match("range", '[0-9]+-[0-9]+')
              THEN 'offres_api/offres/search_date=' || strftime(search_date, '%Y-%m-%d') || '/query='
                   || {SLUG_SQL.format(q='query')} || '/range=' || "range" END AS batch_dir
  FROM cap
)
SELECT capture_id, slug, batch_dir,
       CASE WHEN batch_dir IS NOT NULL THEN count(*) OVER (PARTITION BY batch_dir) END AS n_same_dir
FROM dirs"""

PLAN_PAGES_CTE = HEADER_LOG_CTE + """,
latest AS (
  SELECT l.search_date, l.slug, arg_max(l.total, (l.saved_at, l.capture_id)) AS total
  FROM (SELECT c.search_date, g.* FROM log g JOIN cap c USING (capture_id)) l
  WHERE l.total IS NOT NULL GROUP BY ALL
),
pages AS (
  SELECT search_date, slug, total, unnest(range(0, total, 150)) AS page_start FROM latest WHERE total > 0
),
landed AS (
  SELECT DISTINCT c.search_date, g.slug, split_part(c."range", '-', 1)::HUGEINT AS a, split_part(c."range", '-', 2)::HUGEINT AS b
  FROM cap c JOIN log g USING (capture_id)
  WHERE c.status_code IN (200, 206) AND regexp_full_match(c."range", '[0-9]+-[0-9]+')
),
planned AS (
  SELECT search_date, slug, page_start, least(page_start + 149, total - 1) AS page_end, total FROM pages
),
plan AS (
  SELECT search_date, slug, page_start || '-' || page_end AS "range", page_start, total,
         EXISTS (SELECT 1 FROM landed l WHERE l.search_date = p.search_date AND l.slug = p.slug
                 AND l.a <= p.page_start AND l.b >= p.page_end) AS landed
  FROM planned p
)"""

PLAN_PAGES_SQL = "WITH " + PLAN_PAGES_CTE + """
SELECT search_date, slug, "range", page_start, total, landed FROM plan"""

DAILY_CAPTURE_COMPLETENESS_SQL = "WITH " + PLAN_PAGES_CTE + """
SELECT search_date, slug, count(*) AS pages_needed, count(*) FILTER (WHERE landed) AS pages_landed,
       count(*) = count(*) FILTER (WHERE landed) AS complete, any_value(total) AS total
FROM plan GROUP BY search_date, slug"""
