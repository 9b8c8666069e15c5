"""Technology mentions in offers, and the gold tables built on them.

The dictionary is the ``tech_terms`` lookup: ``technology`` terms to find
and ``exclude`` phrases to blank out first (``tableau de bord`` is not the
Tableau product, ``NoSQL`` is not SQL).  A term matches when it occurs with
no letter or digit right before or after it, case ignored.

Each term is looked up by its longest word: an offer is only compared with
the terms whose longest word it holds, found by a join, so the dictionary can
be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.functions.text import NON_WORD, SLUG_SQL
from offer_lake.operators.gold import SALARY_RANGES_CTE, annual_pay, keyword_offers, ratio
from offer_lake.operators.offers import SILVER_CTE

# Between the labels of an offer's skills, so that no term spans two of them.
LABEL_END = "\0"


def _quoted(text: Column) -> Column:
    """Java regular expression that matches ``text`` itself."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def exclusions(terms: DataFrame) -> Column:
    """One pattern for all exclusion phrases, longest first; matches nothing without any."""
    phrases = terms.where("kind = 'exclude' and term != ''").select(F.lower("term").alias("t")).distinct()
    ordered = F.array_sort(F.collect_list(F.struct((-F.length("t")).alias("n"), _quoted(F.col("t")).alias("p"))))
    pattern = F.nullif(F.array_join(ordered["p"], "|"), F.lit(""))
    return phrases.agg(F.coalesce(pattern, F.lit("(?!)"))).scalar()


def term_patterns(terms: DataFrame) -> DataFrame:
    """Technology terms with the word to look them up by and the pattern they must match.

    A term without letters or digits is looked up by the empty word.
    """
    lowered = F.lower("term")
    longest = F.array_max(F.transform(F.split(lowered, NON_WORD), lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))
    return terms.where("kind = 'technology' and term != ''").select("term").distinct().select(
        "term", longest["w"].alias("word"),
        F.concat(F.lit(r"(?<![\p{L}\p{N}])"), _quoted(lowered), F.lit(r"(?![\p{L}\p{N}])")).alias("pattern"),
    )


def extract_technologies(silver: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per offer and technology found in its skills, description or title."""
    session.ensure_checkpoint_dir(silver.sparkSession)
    excluded = exclusions(terms)

    def scrubbed(text: Column) -> Column:
        return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), excluded, F.lit(" "))

    texts = silver.select(
        "offer_id",
        scrubbed(F.array_join(F.transform("competences", lambda c: c["libelle"]), LABEL_END)).alias("skills"),
        scrubbed(F.col("description")).alias("description"),
        scrubbed(F.col("title")).alias("title"),
    ).checkpoint()  # read for its words and again for the patterns
    held = F.split(F.concat_ws(LABEL_END, F.lit(""), "skills", "description", "title"), NON_WORD)
    words = texts.select("offer_id", F.explode(F.array_distinct(held)).alias("word"))
    candidates = words.join(term_patterns(terms), "word").select("offer_id", "term", "pattern")
    return texts.join(candidates, "offer_id").select(
        "offer_id", "term",
        F.rlike("skills", F.col("pattern")).alias("in_skills"),
        F.rlike("description", F.col("pattern")).alias("in_description"),
        F.rlike("title", F.col("pattern")).alias("in_title"),
    ).where("in_skills or in_description or in_title")


SOURCES = ["skills", "description", "title", "none"]


def skill_source_coverage(silver: DataFrame, matches: DataFrame) -> DataFrame:
    """Where each offer's technologies are found first: skills, description, title or nowhere."""
    per_offer = matches.groupBy("offer_id").agg(
        F.bool_or("in_skills").alias("s"), F.bool_or("in_description").alias("d"), F.bool_or("in_title").alias("t")
    )
    sourced = silver.select("offer_id").join(per_offer, "offer_id", "left").select(
        F.when(F.col("s"), "skills").when(F.col("d"), "description").when(F.col("t"), "title")
        .otherwise("none").alias("source")
    )
    counts = sourced.groupBy("source").agg(F.count("*").alias("n"))
    spark = silver.sparkSession
    all_sources = spark.createDataFrame([(s,) for s in SOURCES], "source string")
    n_all = silver.agg(F.count("*")).scalar()
    out = all_sources.join(counts, "source", "left").select(
        "source", F.coalesce(F.col("n"), F.lit(0)).alias("n_offers")
    )
    return out.select("source", "n_offers", ratio("n_offers", n_all).alias("share"))


def technology_demand_by_keyword(mapping: DataFrame, matches: DataFrame) -> DataFrame:
    ko = keyword_offers(mapping)
    named = ko.join(matches.select("offer_id", "term").distinct(), "offer_id")
    cells = named.groupBy("keyword", "term").agg(F.count("*").alias("n_offers"))
    totals = ko.groupBy("keyword").agg(F.count("*").alias("n_total"))
    return cells.join(totals, "keyword").select(
        "keyword", "term", "n_offers", ratio("n_offers", "n_total").alias("share")
    )


def technology_weekly_trend(sights: DataFrame, matches: DataFrame) -> DataFrame:
    weekly = sights.select(
        F.date_trunc("week", "search_date").cast("date").alias("week_start"), "offer_id"
    ).distinct()
    named = weekly.join(matches.select("offer_id", "term").distinct(), "offer_id")
    cells = named.groupBy("week_start", "term").agg(F.count("*").alias("n_offers"))
    totals = weekly.groupBy("week_start").agg(F.count("*").alias("n_week_offers"))
    return cells.join(totals, "week_start").select(
        "week_start", "term", "n_offers", "n_week_offers", ratio("n_offers", "n_week_offers").alias("share")
    )


def technology_cooccurrence(matches: DataFrame) -> DataFrame:
    """Pairs of technologies named in the same offer."""
    ot = matches.select("offer_id", "term").distinct()
    sizes = ot.groupBy("term").agg(F.count("*").alias("n"))
    a = ot.select("offer_id", F.col("term").alias("term_a"))
    b = ot.select("offer_id", F.col("term").alias("term_b"))
    both = a.join(b, "offer_id").where(F.col("term_a") < F.col("term_b")).groupBy("term_a", "term_b").agg(
        F.count("*").alias("n_both")
    )
    out = both.join(sizes.select(F.col("term").alias("term_a"), F.col("n").alias("n_a")), "term_a")
    out = out.join(sizes.select(F.col("term").alias("term_b"), F.col("n").alias("n_b")), "term_b")
    return out.select(
        "term_a", "term_b", "n_both", "n_a", "n_b",
        ratio("n_both", F.col("n_a") + F.col("n_b") - F.col("n_both")).alias("jaccard"),
    )


def salary_by_technology(silver: DataFrame, matches: DataFrame) -> DataFrame:
    pay = annual_pay(silver).join(matches.select("offer_id", "term").distinct(), "offer_id")
    return pay.groupBy("term").agg(
        F.count("*").alias("n_offers"),
        F.avg("midpoint").alias("avg_mid"),
        F.percentile("midpoint", 0.5).alias("median_mid"),
    )


# --- reference SQL (DuckDB) ------------------------------------------------

MATCHES_CTE = SILVER_CTE + """,
techs AS (SELECT term, lower(term) AS lt FROM tech_terms WHERE kind = 'technology'),
excl AS (
  SELECT COALESCE(string_agg(regexp_escape(lower(term)), '|' ORDER BY length(term) DESC, lower(term)), '$^') AS p
  FROM tech_terms WHERE kind = 'exclude'
),
texts AS (
  SELECT s.offer_id,
         regexp_replace(lower(COALESCE(NULLIF(trim(s.payload ->> 'intitule'), ''), '')), excl.p, ' ', 'g') AS t,
         regexp_replace(lower(COALESCE(NULLIF(trim(s.payload ->> 'description'), ''), '')), excl.p, ' ', 'g') AS d,
         list_transform(
           CASE WHEN json_type(s.payload, '$.competences') = 'ARRAY'
                THEN CAST(json_extract(s.payload, '$.competences') AS JSON[]) ELSE [] END,
           lambda c: regexp_replace(lower(COALESCE(c ->> 'libelle', '')), excl.p, ' ', 'g')) AS sk
  FROM silver s, excl
),
matches AS (
  SELECT x.offer_id, k.term,
         len(list_filter(x.sk, lambda v: regexp_matches(v, '(^|[^\\p{L}\\p{N}])' || regexp_escape(k.lt) || '($|[^\\p{L}\\p{N}])'))) > 0 AS in_skills,
         regexp_matches(x.d, '(^|[^\\p{L}\\p{N}])' || regexp_escape(k.lt) || '($|[^\\p{L}\\p{N}])') AS in_description,
         regexp_matches(x.t, '(^|[^\\p{L}\\p{N}])' || regexp_escape(k.lt) || '($|[^\\p{L}\\p{N}])') AS in_title
  FROM texts x, techs k
),
found AS (SELECT * FROM matches WHERE in_skills OR in_description OR in_title)"""

EXTRACT_TECHNOLOGIES_SQL = "WITH " + MATCHES_CTE + """
SELECT offer_id, term, in_skills, in_description, in_title FROM found"""

SKILL_SOURCE_COVERAGE_SQL = "WITH " + MATCHES_CTE + """,
per_offer AS (
  SELECT s.offer_id,
         CASE WHEN bool_or(f.in_skills) THEN 'skills' WHEN bool_or(f.in_description) THEN 'description'
              WHEN bool_or(f.in_title) THEN 'title' ELSE 'none' END AS source
  FROM silver s LEFT JOIN found f USING (offer_id) GROUP BY s.offer_id
),
sources AS (SELECT unnest(['skills', 'description', 'title', 'none']) AS source)
SELECT src.source, count(p.offer_id) AS n_offers,
       CASE WHEN (SELECT count(*) FROM silver) > 0 THEN count(p.offer_id)::DOUBLE / (SELECT count(*) FROM silver) END AS share
FROM sources src LEFT JOIN per_offer p USING (source) GROUP BY src.source"""

TECHNOLOGY_COOCCURRENCE_SQL = "WITH " + MATCHES_CTE + """,
ot AS (SELECT DISTINCT offer_id, term FROM found),
sizes AS (SELECT term, count(*) AS n FROM ot GROUP BY term),
pairs AS (
  SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_both
  FROM ot a JOIN ot b ON a.offer_id = b.offer_id AND a.term < b.term GROUP BY ALL
)
SELECT term_a, term_b, n_both, sa.n AS n_a, sb.n AS n_b, n_both::DOUBLE / (sa.n + sb.n - n_both) AS jaccard
FROM pairs JOIN sizes sa ON sa.term = term_a JOIN sizes sb ON sb.term = term_b"""

SALARY_BY_TECHNOLOGY_SQL = "WITH " + MATCHES_CTE.replace(SILVER_CTE, SALARY_RANGES_CTE, 1) + """
SELECT f.term, count(*) AS n_offers, avg(a.midpoint) AS avg_mid, median(a.midpoint) AS median_mid
FROM (SELECT DISTINCT offer_id, term FROM found) f JOIN annual a USING (offer_id)
GROUP BY f.term"""

TECHNOLOGY_DEMAND_BY_KEYWORD_SQL = "WITH " + MATCHES_CTE + """,
keyword_offers AS (SELECT DISTINCT """ + SLUG_SQL.format(q="query") + """ AS keyword, offer_id FROM sightings),
named AS (SELECT DISTINCT k.keyword, k.offer_id, f.term FROM keyword_offers k JOIN found f USING (offer_id)),
cells AS (SELECT keyword, term, count(*) AS n_offers FROM named GROUP BY ALL),
totals AS (SELECT keyword, count(*) AS n FROM keyword_offers GROUP BY keyword)
SELECT c.keyword, c.term, c.n_offers, c.n_offers::DOUBLE / t.n AS share
FROM cells c JOIN totals t USING (keyword)"""

TECHNOLOGY_WEEKLY_TREND_SQL = "WITH " + MATCHES_CTE + """,
weekly AS (SELECT DISTINCT date_trunc('week', search_date)::DATE AS week_start, offer_id FROM sightings),
cells AS (
  SELECT w.week_start, f.term, count(DISTINCT w.offer_id) AS n_offers
  FROM weekly w JOIN found f USING (offer_id) GROUP BY ALL
),
totals AS (SELECT week_start, count(*) AS n_week_offers FROM weekly GROUP BY week_start)
SELECT c.week_start, c.term, c.n_offers, t.n_week_offers, c.n_offers::DOUBLE / t.n_week_offers AS share
FROM cells c JOIN totals t USING (week_start)"""
