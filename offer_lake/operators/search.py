"""Search over stored offers, answering captured searches locally.

Words are lower-cased, stripped of accents and split on anything that is
not a letter or digit.  An offer matches a query when every query word is
among its title or description words.  Matching is an equi-join on words;
ranking (by offer id) is balanced across tasks even for a query that
matches a large share of all offers, and each search then reads only the
one or two rank buckets its range touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.functions.text import SLUG_SQL, WORDS_SQL, folded, range_end, range_start, valid_range, word_rows, words
from offer_lake.operators.gold import phrase_matches
from offer_lake.operators.offers import SILVER_CTE
from offer_lake.operators.ordering import rank_within

# Largest page a search returns, as the search API does.
MAX_PAGE = 150


def offer_words(silver: DataFrame) -> DataFrame:
    """Distinct (doc_id, token) words of each offer's title and description."""
    docs = silver.select(F.col("offer_id").alias("doc_id"), "title", "description")
    return word_rows(docs, "doc_id", "title", "description")


def search_words(queries: DataFrame) -> DataFrame:
    """(query, words): the distinct words of each query, sorted; spellings with the same words agree, those without any are left out."""
    tokens = F.array_sort(F.array_distinct(words(folded("query"))))
    return queries.select("query").distinct().select("query", tokens.alias("words")).where(F.size("words") > 0)


def ranked_matches(doc_words: DataFrame, asked: DataFrame) -> DataFrame:
    """All (words, offer_id, position) with position the 0-based rank by offer id."""
    phrases = asked.select("words").distinct().select(F.col("words").alias("phrase_id"), F.col("words").alias("tokens"))
    hits = phrase_matches(doc_words, phrases).select(F.col("phrase_id").alias("words"), F.col("doc_id").alias("offer_id"))
    return rank_within(hits, group=["words"], order=["offer_id"], out="position")


def answer_searches(doc_words: DataFrame, searches: DataFrame) -> DataFrame:
    """Offers returned for each (query, range): ranks a..min(b, a+149), with totals.

    ``doc_words`` (doc_id, token) are the words of the offers.  Each set of
    query words is matched and ranked once, however it is spelled.
    """
    asked = search_words(searches)
    searches = searches.join(asked, "query").where(valid_range("range")).select(
        "query", "words", "range",
        range_start("range").alias("a"),
        F.least(range_end("range"), range_start("range") + MAX_PAGE - 1).alias("hi"),
    ).where(F.col("hi") >= F.col("a"))
    ranked = ranked_matches(doc_words, asked)
    totals = ranked.groupBy("words").agg(F.count("*").alias("total"))
    buckets = searches.select(
        "*", F.explode(F.sequence(F.floor(F.col("a") / MAX_PAGE), F.floor(F.col("hi") / MAX_PAGE))).alias("bucket")
    )
    bucketed = ranked.withColumn("bucket", F.floor(F.col("position") / MAX_PAGE))
    page = buckets.join(bucketed, ["words", "bucket"]).where(
        F.col("position").between(F.col("a"), F.col("hi"))
    )
    return page.join(totals, "words").select("query", "range", "offer_id", "position", "total")


def search_offers(captures: DataFrame, silver: DataFrame) -> DataFrame:
    """Answer every distinct captured (query, range) from stored offers."""
    searches = captures.select("query", "range").distinct()
    return answer_searches(offer_words(silver), searches)


def search_smoke_count(silver: DataFrame, query: str = "data engineer", rng: str = "0-1") -> DataFrame:
    """Returned rows and total matches for one fixed search."""
    spark = silver.sparkSession
    search = spark.createDataFrame([(query, rng)], "query string, range string")
    rows = answer_searches(offer_words(silver), search)
    phrases = search.select(F.col("query").alias("phrase_id"), words(folded("query")).alias("tokens"))
    total = phrase_matches(offer_words(silver), phrases).agg(F.count("*")).scalar()
    return rows.agg(F.count("*").alias("n_returned")).select("n_returned", total.alias("total"))


def search_parity(captures: DataFrame, sights: DataFrame, silver: DataFrame) -> DataFrame:
    """Per capture, the overlap between captured ids and the local answer."""
    from offer_lake.functions import json as J

    caps = (
        captures.where(valid_range("range"))
        .select("capture_id", "query", "range", J.results(F.col("body")).isNotNull().alias("ok"))
        .where("ok")
        .dropDuplicates(["capture_id"])
        .drop("ok")
    )
    # One small row per capture, read by four branches below: written once to
    # the shared checkpoint folder so the bodies are not parsed again for each.
    session.ensure_checkpoint_dir(caps.sparkSession)
    caps = caps.checkpoint()
    captured = sights.select("capture_id", "offer_id").join(caps.select("capture_id"), "capture_id", "left_semi")
    local = answer_searches(offer_words(silver), caps.select("query", "range").distinct())
    local_ids = caps.join(local.select("query", "range", "offer_id"), ["query", "range"]).select("capture_id", "offer_id")
    both = captured.withColumn("c", F.lit(True)).join(
        local_ids.withColumn("l", F.lit(True)), ["capture_id", "offer_id"], "full"
    )
    counts = both.groupBy("capture_id").agg(
        F.count_if(F.col("c").isNotNull()).alias("n_captured"),
        F.count_if(F.col("l").isNotNull()).alias("n_local"),
        F.count_if(F.col("c").isNotNull() & F.col("l").isNotNull()).alias("n_both"),
        F.count("*").alias("n_union"),
    )
    out = caps.select("capture_id").join(counts, "capture_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "capture_id",
        F.coalesce("n_captured", zero).alias("n_captured"),
        F.coalesce("n_local", zero).alias("n_local"),
        F.coalesce("n_both", zero).alias("n_both"),
        F.try_divide(F.col("n_both").cast("double"), F.nullif(F.col("n_union"), F.lit(0)).cast("double")).alias("jaccard"),
    )


# --- reference SQL (DuckDB) ------------------------------------------------

def _search_sql(searches: str) -> str:
    """Reference SQL answering the (query, range) rows of the ``searches`` CTE body."""
    return "WITH " + SILVER_CTE + f""",
searches AS ({searches}),
docs AS (
  SELECT offer_id,
         list_distinct({WORDS_SQL.format(x="title")} || {WORDS_SQL.format(x="payload ->> 'description'")}) AS toks
  FROM silver
),
q AS (SELECT DISTINCT query, {WORDS_SQL.format(x="query")} AS qt FROM searches),
hits AS (SELECT q.query, d.offer_id FROM q JOIN docs d ON len(q.qt) > 0 AND list_has_all(d.toks, q.qt)),
matched AS (
  SELECT query, offer_id, row_number() OVER (PARTITION BY query ORDER BY offer_id) - 1 AS position,
         count(*) OVER (PARTITION BY query) AS total
  FROM hits
),
bounds AS (
  SELECT query, "range", TRY_CAST(split_part("range", '-', 1) AS BIGINT) AS a,
         TRY_CAST(split_part("range", '-', 2) AS BIGINT) AS b
  FROM searches WHERE regexp_full_match("range", '[0-9]+-[0-9]+')
),
answers AS (
  SELECT s.query, s."range", r.offer_id, r.position, r.total
  FROM bounds s JOIN matched r USING (query)
  WHERE r.position BETWEEN s.a AND least(s.b, s.a + 149)
)"""


SEARCH_OFFERS_SQL = _search_sql('SELECT DISTINCT query, "range" FROM captures') + """
SELECT query, "range", offer_id, position, total FROM answers"""

SEARCH_SMOKE_COUNT_SQL = _search_sql('SELECT \'data engineer\' AS query, \'0-1\' AS "range"') + """
SELECT (SELECT count(*) FROM answers) AS n_returned, COALESCE((SELECT count(*) FROM hits), 0) AS total"""

SEARCH_PARITY_SQL = _search_sql(
    'SELECT DISTINCT query, "range" FROM cap WHERE regexp_full_match("range", \'[0-9]+-[0-9]+\') '
    "AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.resultats') = 'ARRAY'"
) + """,
caps AS (
  SELECT capture_id, query, "range" FROM cap
  WHERE regexp_full_match("range", '[0-9]+-[0-9]+')
    AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.resultats') = 'ARRAY'
),
captured AS (SELECT capture_id, offer_id FROM sightings WHERE capture_id IN (SELECT capture_id FROM caps)),
local_ids AS (SELECT c.capture_id, a.offer_id FROM caps c JOIN answers a USING (query, "range")),
both_sides AS (
  SELECT COALESCE(x.capture_id, y.capture_id) AS capture_id, x.offer_id IS NOT NULL AS c, y.offer_id IS NOT NULL AS l
  FROM captured x FULL JOIN local_ids y ON x.capture_id = y.capture_id AND x.offer_id = y.offer_id
),
counts AS (
  SELECT capture_id, count(*) FILTER (WHERE c) AS n_captured, count(*) FILTER (WHERE l) AS n_local,
         count(*) FILTER (WHERE c AND l) AS n_both, count(*) AS n_union
  FROM both_sides GROUP BY capture_id
)
SELECT k.capture_id, COALESCE(n_captured, 0) AS n_captured, COALESCE(n_local, 0) AS n_local,
       COALESCE(n_both, 0) AS n_both, CASE WHEN n_union > 0 THEN n_both::DOUBLE / n_union END AS jaccard
FROM caps k LEFT JOIN counts USING (capture_id)"""


def local_match_counts(silver: DataFrame, queries: DataFrame) -> DataFrame:
    """(query, local_total): stored offers whose words include all of the query's words."""
    phrases = queries.select(F.col("query").alias("phrase_id"), words(folded("query")).alias("tokens"))
    hits = phrase_matches(offer_words(silver), phrases)
    return hits.groupBy(F.col("phrase_id").alias("query")).agg(F.count("*").alias("local_total"))


def keyword_total_vs_local(captures: DataFrame, silver: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per search date and keyword: the advertised total against the stored offers matching it.

    The advertised total and the query text are those of the day's latest
    capture that advertises a total; ``local_total`` counts stored offers
    (all dates) whose words include every word of that query, so
    ``coverage`` tells how much of what the search API offers the lake holds.
    ``keywords`` is (query, keyword) for every captured query text.
    """
    from offer_lake.functions import http as H

    cr = H.header("response_headers", "content-range")
    base = captures.select(
        "capture_id", "query", "search_date", "saved_at", H.content_range_part(cr, 3).alias("total")
    ).where(F.col("total").isNotNull()).dropDuplicates(["capture_id"]).join(keywords, "query")
    latest = base.groupBy("search_date", "keyword").agg(
        F.max_by(F.struct("total", "query"), F.struct("saved_at", "capture_id")).alias("l")
    ).select("search_date", "keyword", F.col("l.query").alias("query"), F.col("l.total").alias("advertised_total"))
    local = local_match_counts(silver, latest.select("query").distinct())
    out = latest.join(local, "query", "left")
    return out.select(
        "search_date", "keyword", "query", "advertised_total",
        F.coalesce("local_total", F.lit(0).cast("bigint")).alias("local_total"),
        F.try_divide(
            F.coalesce("local_total", F.lit(0)).cast("double"), F.nullif("advertised_total", F.lit(0)).cast("double")
        ).alias("coverage"),
    )


KEYWORD_TOTAL_VS_LOCAL_SQL = _search_sql('SELECT DISTINCT query, \'0-0\' AS "range" FROM captures') + """,
totals AS (
  SELECT capture_id, query, search_date, saved_at,
         CASE WHEN regexp_matches(cr, '^(?:\\w+ )?(\\d+)-(\\d+)(?:/(\\d+))?$')
              THEN TRY_CAST(NULLIF(regexp_extract(cr, '^(?:\\w+ )?(\\d+)-(\\d+)(?:/(\\d+))?$', 3), '') AS BIGINT) END AS total
  FROM (SELECT *, (list_filter(response_headers, lambda h: lower(h.name) = 'content-range'))[1].value AS cr
        FROM (SELECT DISTINCT ON (capture_id) * FROM captures))
),
latest AS (
  SELECT search_date, """ + SLUG_SQL.format(q="query") + """ AS keyword,
         arg_max(query, (saved_at, capture_id)) AS query, arg_max(total, (saved_at, capture_id)) AS advertised_total
  FROM totals WHERE total IS NOT NULL GROUP BY ALL
),
local_counts AS (SELECT query, count(*) AS local_total FROM hits GROUP BY query)
SELECT l.search_date, l.keyword, l.query, l.advertised_total, COALESCE(c.local_total, 0) AS local_total,
       CASE WHEN l.advertised_total <> 0 THEN COALESCE(c.local_total, 0)::DOUBLE / l.advertised_total END AS coverage
FROM latest l LEFT JOIN local_counts c USING (query)"""
