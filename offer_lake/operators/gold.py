"""Gold tables over silver offers and the offer-query bridge.

Inputs are DataFrames: ``silver`` from :func:`offers.silver_offers`,
``mapping`` from :func:`offers.offer_query_map`, and the fixed lookups
(keywords, occupation codes, departments).  Lookups are joined after
aggregating, where they meet the fewest rows, and Spark broadcasts them
from their measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.functions.text import SLUG_SQL, WORDS_SQL, folded, slug, word_rows, words
from offer_lake.operators.offers import SIGHTINGS_CTE, SILVER_CTE


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when the denominator is 0 or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), F.nullif(d, F.lit(0)).cast("double"))


def keyword_offers(mapping: DataFrame) -> DataFrame:
    """Distinct (keyword, offer_id), the keyword being the slug of the query.

    Uses the mapping's ``keyword`` column when it has one
    (:func:`offers.with_keywords`); otherwise slugs its distinct queries.
    """
    if "keyword" in mapping.columns:
        return mapping.select("keyword", "offer_id").distinct()
    queries = mapping.select("source_query").distinct().withColumn("keyword", slug("source_query"))
    return mapping.select("source_query", "offer_id").distinct().join(
        queries, "source_query"
    ).select("keyword", "offer_id").distinct()


def keyword_overlap(mapping: DataFrame) -> DataFrame:
    """Share of offers returned by more than one keyword."""
    per_offer = keyword_offers(mapping).groupBy("offer_id").agg(F.count("*").alias("n_keywords"))
    total = per_offer.agg(
        F.count("*").alias("n_offers"),
        F.count_if(F.col("n_keywords") >= 2).alias("n_multi"),
    )
    return total.select("n_offers", "n_multi", ratio("n_multi", "n_offers").alias("share"))


def keyword_jaccard_matrix(mapping: DataFrame) -> DataFrame:
    """Shared offers and Jaccard similarity for every pair of keywords.

    Pairs are formed per offer from the keywords that returned it; their
    number per offer is bounded by the number of keywords, not by data size.
    """
    ko = keyword_offers(mapping)
    sizes = ko.groupBy("keyword").agg(F.count("*").alias("n"))
    a = ko.select(F.col("keyword").alias("keyword_a"), "offer_id")
    b = ko.select(F.col("keyword").alias("keyword_b"), "offer_id")
    both = (
        a.join(b, "offer_id")
        .where(F.col("keyword_a") < F.col("keyword_b"))
        .groupBy("keyword_a", "keyword_b")
        .agg(F.count("*").alias("n_both"))
    )
    out = both.join(sizes.select(F.col("keyword").alias("keyword_a"), F.col("n").alias("n_a")), "keyword_a")
    out = out.join(sizes.select(F.col("keyword").alias("keyword_b"), F.col("n").alias("n_b")), "keyword_b")
    return out.select(
        "keyword_a", "keyword_b", "n_a", "n_b", "n_both",
        ratio("n_both", F.col("n_a") + F.col("n_b") - F.col("n_both")).alias("jaccard"),
    )


# --- pay ---------------------------------------------------------------

# Pay label, e.g. "Annuel de 42000.0 Euros à 50000.0 Euros sur 12.0 mois".
SALARY_PATTERN = (
    r"^(Annuel|Mensuel|Horaire) de (\d+(?:\.\d+)?) Euros"
    r"(?: à (\d+(?:\.\d+)?) Euros)?(?: sur (\d+(?:\.\d+)?) mois)?$"
)


def salary_info(silver: DataFrame) -> DataFrame:
    """Raw salary text per offer and whether any is given."""
    raw = F.coalesce(F.col("salaire.libelle"), F.col("salaire.commentaire"))
    return silver.select(
        "offer_id", raw.alias("salary_raw"), raw.isNotNull().alias("has_salary_info")
    )


def salary_ranges(silver: DataFrame, *also: str) -> DataFrame:
    """Pay period, amounts and months parsed from the salary label, and the columns ``also`` of silver."""
    label = F.col("salaire.libelle")

    def part(i: int) -> Column:
        return F.nullif(F.regexp_extract(label, SALARY_PATTERN, i), F.lit(""))

    parsed = silver.where(label.rlike(SALARY_PATTERN)).select(
        "offer_id",
        part(1).alias("period"),
        part(2).try_cast("decimal(12,2)").alias("min_amount"),
        F.coalesce(part(3), part(2)).try_cast("decimal(12,2)").alias("max_amount"),
        part(4).try_cast("decimal(5,2)").alias("months"),
        *also,
    )
    return parsed


def annual_pay(silver: DataFrame, *also: str) -> DataFrame:
    """Annual offers with their pay midpoint and the columns ``also`` of silver."""
    ranges = salary_ranges(silver, *also).where(F.col("period") == "Annuel")
    return ranges.select(
        "offer_id",
        "min_amount",
        "max_amount",
        ((F.col("min_amount") + F.col("max_amount")) / 2).cast("double").alias("midpoint"),
        *also,
    )


def salary_coverage(silver: DataFrame) -> DataFrame:
    """Shares of offers with salary text and with a parsed amount."""
    flags = silver.select(
        F.coalesce(F.col("salaire.libelle"), F.col("salaire.commentaire")).isNotNull().alias("text"),
        F.coalesce(F.col("salaire.libelle").rlike(SALARY_PATTERN), F.lit(False)).alias("parsed"),
    )
    agg = flags.agg(
        F.count("*").alias("n_offers"),
        F.count_if("text").alias("n_text"),
        F.count_if("parsed").alias("n_parsed"),
    )
    return agg.select(
        "n_offers", "n_text", "n_parsed",
        ratio("n_text", "n_offers").alias("share_text"),
        ratio("n_parsed", "n_offers").alias("share_parsed"),
    )


def company_coverage(silver: DataFrame) -> DataFrame:
    """Share of offers naming their employer."""
    agg = silver.agg(
        F.count("*").alias("n_offers"),
        F.count_if(F.col("company_name").isNotNull()).alias("n_named"),
    )
    return agg.select("n_offers", "n_named", ratio("n_named", "n_offers").alias("share"))


def _pay_stats(grouped) -> DataFrame:
    return grouped.agg(
        F.count("*").alias("n_offers"),
        F.min("min_amount").cast("double").alias("min_pay"),
        F.max("max_amount").cast("double").alias("max_pay"),
        F.avg("midpoint").alias("avg_mid"),
        # Exact median; its buffer holds distinct midpoints, not rows.
        F.percentile("midpoint", 0.5).alias("median_mid"),
    )


def salary_by_rome_code(silver: DataFrame, codes: DataFrame) -> DataFrame:
    """Annual pay statistics per occupation code, null code kept."""
    pay = annual_pay(silver, "rome_code")
    stats = _pay_stats(pay.groupBy("rome_code"))
    return stats.join(codes.select("rome_code", "label"), "rome_code", "left").select(
        "rome_code", "label", "n_offers", "min_pay", "max_pay", "avg_mid", "median_mid"
    )


def approx_salary_quantiles_by_rome(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of annual pay midpoints per occupation code."""
    pay = annual_pay(silver, "rome_code")
    q = F.percentile_approx("midpoint", [0.25, 0.5, 0.75], accuracy)
    stats = pay.groupBy("rome_code").agg(F.count("*").alias("n_offers"), q.alias("q"))
    return stats.select(
        "rome_code", "n_offers",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def weekly_offers_by_code(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Offers found each week per occupation code: how many, how many new, and their annual pay.

    Weeks start on Monday.  An offer is new in the first week that found it,
    and its code and pay are those of its silver row.
    """
    week = F.to_date(F.date_trunc("week", "search_date"))
    seen = bronze.where("offer_id <> ''").select(week.alias("week_start"), "offer_id").distinct()
    first = F.min("week_start").over(Window.partitionBy("offer_id"))
    offers = seen.withColumn("first_week", first).join(silver.select("offer_id", "rome_code"), "offer_id")
    paid = offers.join(annual_pay(silver).select("offer_id", "midpoint"), "offer_id", "left")
    return paid.groupBy("week_start", "rome_code").agg(
        F.count("*").alias("n_offers"), F.count_if(F.col("week_start") == F.col("first_week")).alias("n_new"),
        F.count("midpoint").alias("n_paid"), F.percentile("midpoint", 0.5).alias("median_mid"),
    )


# --- places ------------------------------------------------------------


def department(postcode: Column) -> Column:
    """French department of a five-digit postcode; 3 digits overseas (97x, 98x)."""
    return F.when(
        postcode.rlike(r"^[0-9]{5}$"),
        F.when(postcode.rlike(r"^9[78]"), F.substring(postcode, 1, 3)).otherwise(
            F.substring(postcode, 1, 2)
        ),
    )


def with_department(silver: DataFrame) -> DataFrame:
    return silver.withColumn("dept_code", department(F.col("postcode")))


def offers_by_department(silver: DataFrame, departments: DataFrame) -> DataFrame:
    counts = with_department(silver).groupBy("dept_code").agg(F.count("*").alias("n_offers"))
    return counts.join(departments, "dept_code", "left").select(
        "dept_code",
        "dept_name",
        F.coalesce(F.col("in_idf"), F.lit(False)).alias("in_idf"),
        "n_offers",
    )


def offers_by_department_idf(silver: DataFrame, departments: DataFrame) -> DataFrame:
    """Offers in each Paris-region department, zeros included, with shares."""
    counts = with_department(silver).groupBy("dept_code").agg(F.count("*").alias("n"))
    idf = departments.where(F.col("in_idf"))
    joined = idf.join(counts, "dept_code", "left").select(
        "dept_code", "dept_name", F.coalesce(F.col("n"), F.lit(0)).alias("n_offers")
    )
    everything = Window.partitionBy()
    return joined.select(
        "dept_code", "dept_name", "n_offers",
        ratio("n_offers", F.sum("n_offers").over(everything)).alias("share"),
    )


def salary_by_department(silver: DataFrame, departments: DataFrame) -> DataFrame:
    pay = annual_pay(with_department(silver), "dept_code")
    stats = pay.groupBy("dept_code").agg(
        F.count("*").alias("n_offers"),
        F.avg("midpoint").alias("avg_mid"),
        F.percentile("midpoint", 0.5).alias("median_mid"),
    )
    return stats.join(departments.select("dept_code", "in_idf"), "dept_code", "left").select(
        "dept_code", "n_offers", "avg_mid", "median_mid",
        F.coalesce(F.col("in_idf"), F.lit(False)).alias("in_idf"),
    )


EARTH_RADIUS_KM = 6371.0


def offers_near_point(silver: DataFrame, lat: float = 48.8566, lon: float = 2.3522, radius_km: float = 20.0) -> DataFrame:
    """Offers whose workplace lies within ``radius_km`` of a point (haversine)."""
    la = F.radians(F.col("lieuTravail.latitude"))
    lo = F.radians(F.col("lieuTravail.longitude"))
    la0 = F.radians(F.lit(lat))
    lo0 = F.radians(F.lit(lon))
    h = F.pow(F.sin((la - la0) / 2), 2) + F.cos(la) * F.cos(la0) * F.pow(F.sin((lo - lo0) / 2), 2)
    dist = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
    located = silver.select("offer_id", "postcode", dist.alias("distance_km"))
    return located.where(F.col("distance_km") <= radius_km).select("offer_id", "distance_km", "postcode")


def department_contract_rollup(silver: DataFrame) -> DataFrame:
    """Offer counts by department and contract with subtotals and a total."""
    base = with_department(silver)
    rolled = base.rollup("dept_code", "contract_type").agg(
        F.count("*").alias("n_offers"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "cell").when(F.col("gid") == 1, "department").otherwise("total")
    return rolled.select(level.alias("level"), "dept_code", "contract_type", "n_offers")


# --- occupations ---------------------------------------------------------


def rome_profile(silver: DataFrame, codes: DataFrame) -> DataFrame:
    counts = silver.groupBy("rome_code").agg(F.count("*").alias("n_offers"))
    return counts.join(codes, "rome_code", "left").select(
        "rome_code", "label", F.coalesce(F.col("is_target"), F.lit(False)).alias("is_target"), "n_offers"
    )


def phrase_matches(doc_words: DataFrame, phrases: DataFrame) -> DataFrame:
    """Pairs (doc_id, phrase_id) where the doc's words include all phrase words.

    ``doc_words``: distinct (doc_id, token) rows; ``phrases``: (phrase_id,
    tokens array).  An equi-join on words, so no document is compared with
    every phrase.  Phrases without words match nothing.
    """
    pw = phrases.select("phrase_id", F.explode(F.array_distinct("tokens")).alias("token"))
    need = pw.groupBy("phrase_id").agg(F.count("*").alias("n_need"))
    dw = doc_words.join(pw.select("token").distinct(), "token", "left_semi")
    hits = dw.join(pw, "token").groupBy("doc_id", "phrase_id").agg(F.count("*").alias("n_hit"))
    return hits.join(need, "phrase_id").where(F.col("n_hit") == F.col("n_need")).select("doc_id", "phrase_id")


def data_titles(silver: DataFrame, keywords: DataFrame) -> DataFrame:
    """Offer ids whose title holds all words of at least one search keyword."""
    docs = word_rows(silver.select(F.col("offer_id").alias("doc_id"), "title"), "doc_id", "title")
    phrases = keywords.select(F.col("keyword_id").alias("phrase_id"), words(folded("keyword")).alias("tokens"))
    return phrase_matches(docs, phrases).select(F.col("doc_id").alias("offer_id")).distinct()


def rome_consistency(silver: DataFrame, keywords: DataFrame, codes: DataFrame) -> DataFrame:
    """How often a data or AI title carries an off-target occupation code."""
    titled = silver.join(data_titles(silver, keywords), "offer_id", "left_semi")
    targets = codes.where(F.col("is_target")).select("rome_code", F.lit(True).alias("target"))
    flagged = titled.join(targets, "rome_code", "left")
    agg = flagged.agg(
        F.count("*").alias("n_titles"),
        F.count_if(F.col("target").isNotNull()).alias("n_target"),
        F.count_if(F.col("rome_code").isNotNull() & F.col("target").isNull()).alias("n_off_target"),
        F.count_if(F.col("rome_code").isNull()).alias("n_missing"),
    )
    return agg.select(
        "n_titles", "n_target", "n_off_target", "n_missing",
        ratio("n_off_target", F.col("n_target") + F.col("n_off_target")).alias("share_off_target"),
    )


def relevant_offers(silver: DataFrame, keywords: DataFrame, codes: DataFrame) -> DataFrame:
    """Offers with a data title or a target occupation code (a proxy label)."""
    targets = codes.where(F.col("is_target")).select("rome_code")
    by_code = silver.join(targets, "rome_code", "left_semi").select("offer_id")
    return by_code.union(data_titles(silver, keywords)).distinct()


def keyword_quality(mapping: DataFrame, silver: DataFrame, keywords: DataFrame, codes: DataFrame) -> DataFrame:
    """Recall, noise share, F1 and rank of each search keyword."""
    relevant = relevant_offers(silver, keywords, codes).withColumn("relevant", F.lit(True))
    n_relevant_all = relevant.agg(F.count("*")).scalar()
    ko = keyword_offers(mapping)
    kw = keywords.select("keyword_id", "keyword", slug("keyword").alias("kw_slug"))
    returned = kw.join(ko, kw["kw_slug"] == ko["keyword"], "left").select(
        "keyword_id", kw["keyword"], "offer_id"
    )
    flagged = returned.join(relevant, "offer_id", "left")
    stats = flagged.groupBy("keyword_id", "keyword").agg(
        F.count("offer_id").alias("n_returned"),
        F.count_if(F.col("relevant").isNotNull() & F.col("offer_id").isNotNull()).alias("n_relevant"),
    )
    recall = ratio("n_relevant", n_relevant_all)
    precision = ratio("n_relevant", "n_returned")
    stats = stats.select(
        "keyword_id", "keyword", "n_returned", "n_relevant",
        recall.alias("recall"),
        (F.lit(1.0) - precision).alias("noise_share"),
        precision.alias("_precision"),
    )
    f1 = F.when(
        (F.col("recall") + F.col("_precision")) > 0,
        2 * F.col("recall") * F.col("_precision") / (F.col("recall") + F.col("_precision")),
    )
    stats = stats.withColumn("f1", f1)
    order = Window.orderBy(F.col("f1").desc_nulls_last())
    return stats.select(
        "keyword_id", "keyword", "n_returned", "n_relevant", "recall", "noise_share", "f1",
        F.dense_rank().over(order).cast("int").alias("rank"),
    )


def keyword_portfolio(mapping: DataFrame, silver: DataFrame, keywords: DataFrame, codes: DataFrame) -> DataFrame:
    """The searches to keep, in the order in which they add most relevant offers.

    Each step takes the keyword that returns the most relevant offers no
    earlier choice returned; ties go to fewer other offers, then to the
    smaller keyword.  Offers are first counted by the set of keywords that
    return them, so a step reads these counts, not the offers, and hands the
    driver one row.
    """
    spark = mapping.sparkSession
    session.ensure_checkpoint_dir(spark)
    relevant = relevant_offers(silver, keywords, codes).withColumn("relevant", F.lit(True))
    sets = (
        keyword_offers(mapping).groupBy("offer_id").agg(F.sort_array(F.collect_set("keyword")).alias("keywords"))
        .join(relevant, "offer_id", "left").groupBy("keywords").agg(F.count("relevant").alias("n_relevant"), F.count("*").alias("n"))
        .checkpoint()
    )
    total = sets.agg(F.sum("n_relevant")).first()[0] or 0
    chosen: list[tuple[int, str, int, int, float]] = []
    covered = 0
    while covered < total:
        taken = F.array(*[F.lit(row[1]) for row in chosen]).cast("array<string>")
        best = (
            sets.where(~F.arrays_overlap("keywords", taken)).select(F.explode("keywords").alias("keyword"), "n_relevant", "n")
            .groupBy("keyword").agg(F.sum("n_relevant").alias("new"), F.sum(F.col("n") - F.col("n_relevant")).alias("other"))
            .orderBy(F.desc("new"), "other", "keyword").first()
        )
        covered += best["new"]
        chosen.append((len(chosen) + 1, best["keyword"], best["new"], best["other"], covered / total))
    return spark.createDataFrame(chosen, "step int, keyword string, n_new_relevant long, n_new_other long, coverage double")


# --- employers, contracts, experience --------------------------------------


def employer_top_offers(silver: DataFrame, mapping: DataFrame, top: int = 20) -> DataFrame:
    """The employers with the most distinct offers (a top-k report)."""
    named = silver.where(F.col("company_name").isNotNull()).select(
        "offer_id", F.col("company_name").alias("employer")
    )
    counts = named.groupBy("employer").agg(F.count("*").alias("n_offers"))
    leaders = counts.orderBy(F.col("n_offers").desc(), F.col("employer").asc()).limit(top)
    kw = keyword_offers(mapping).join(named.join(leaders.select("employer"), "employer"), "offer_id")
    n_kw = kw.groupBy("employer").agg(F.count_distinct("keyword").alias("n_keywords"))
    ranked = leaders.join(n_kw, "employer", "left").select(
        "employer", "n_offers", F.coalesce(F.col("n_keywords"), F.lit(0)).alias("n_keywords")
    )
    order = Window.orderBy(F.col("n_offers").desc(), F.col("employer").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "employer", "n_offers", "n_keywords"
    )


def contract_mix_by_keyword(mapping: DataFrame, silver: DataFrame) -> DataFrame:
    ko = keyword_offers(mapping).join(silver.select("offer_id", "contract_type"), "offer_id")
    cells = ko.groupBy("keyword", "contract_type").agg(F.count("*").alias("n_offers"))
    totals = ko.groupBy("keyword").agg(F.count("*").alias("n_total"))
    return cells.join(totals, "keyword").select(
        "keyword", "contract_type", "n_offers", ratio("n_offers", "n_total").alias("share")
    )


# Required experience such as "3 An(s)".
EXPERIENCE_PATTERN = r"^\s*(\d+) An\(s\)\s*$"


def experience_years(silver: DataFrame) -> Column:
    label = F.col("experienceLibelle")
    years = F.when(label.rlike(EXPERIENCE_PATTERN), F.regexp_extract(label, EXPERIENCE_PATTERN, 1).try_cast("int"))
    return F.coalesce(years, F.when(F.col("experienceExige") == "D", F.lit(0)))


def experience_by_keyword(mapping: DataFrame, silver: DataFrame) -> DataFrame:
    offers = silver.select("offer_id", experience_years(silver).alias("years"))
    ko = keyword_offers(mapping).join(offers, "offer_id")
    cells = ko.groupBy("keyword", "years").agg(F.count("*").alias("n_offers"))
    avg = ko.groupBy("keyword").agg(F.avg("years").alias("avg_years"))
    return cells.join(avg, "keyword").select("keyword", "years", "n_offers", "avg_years")


def offer_skills(silver: DataFrame) -> DataFrame:
    """One row per listed skill of an offer, coded or free text."""
    exploded = silver.select("offer_id", F.posexplode("competences").alias("position", "skill"))
    return exploded.select(
        "offer_id",
        F.col("position").cast("int").alias("position"),
        F.col("skill.code").alias("code"),
        F.col("skill.libelle").alias("label"),
        F.col("skill.code").isNotNull().alias("is_coded"),
    )


# --- reference SQL (DuckDB) ------------------------------------------------


KEYWORD_OFFERS_CTE = SIGHTINGS_CTE + """,
keyword_offers AS (
  SELECT DISTINCT """ + SLUG_SQL.format(q="query") + """ AS keyword, offer_id FROM sightings
)"""

KEYWORD_OVERLAP_SQL = "WITH " + KEYWORD_OFFERS_CTE + """,
per_offer AS (SELECT offer_id, count(*) AS n FROM keyword_offers GROUP BY offer_id)
SELECT count(*) AS n_offers, count(*) FILTER (WHERE n >= 2) AS n_multi,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) END AS share
FROM per_offer"""

KEYWORD_JACCARD_MATRIX_SQL = "WITH " + KEYWORD_OFFERS_CTE + """,
sizes AS (SELECT keyword, count(*) AS n FROM keyword_offers GROUP BY keyword),
pairs AS (
  SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_both
  FROM keyword_offers a JOIN keyword_offers b ON a.offer_id = b.offer_id AND a.keyword < b.keyword
  GROUP BY ALL
)
SELECT keyword_a, keyword_b, sa.n AS n_a, sb.n AS n_b, n_both, n_both::DOUBLE / (sa.n + sb.n - n_both) AS jaccard
FROM pairs JOIN sizes sa ON sa.keyword = keyword_a JOIN sizes sb ON sb.keyword = keyword_b"""

SALARY_LABEL_SQL = "NULLIF(trim(payload -> 'salaire' ->> 'libelle'), '')"
SALARY_RAW_SQL = f"COALESCE({SALARY_LABEL_SQL}, NULLIF(trim(payload -> 'salaire' ->> 'commentaire'), ''))"
SALARY_PATTERN_SQL = "'^(Annuel|Mensuel|Horaire) de ([0-9]+(?:\\.[0-9]+)?) Euros(?: à ([0-9]+(?:\\.[0-9]+)?) Euros)?(?: sur ([0-9]+(?:\\.[0-9]+)?) mois)?$'"

SALARY_INFO_SQL = "WITH " + SILVER_CTE + f"""
SELECT offer_id, {SALARY_RAW_SQL} AS salary_raw, {SALARY_RAW_SQL} IS NOT NULL AS has_salary_info FROM silver"""

SALARY_RANGES_CTE = SILVER_CTE + f""",
ranges AS (
  SELECT offer_id, rome_code, postcode,
         regexp_extract({SALARY_LABEL_SQL}, {SALARY_PATTERN_SQL}, 1) AS period,
         TRY_CAST(regexp_extract({SALARY_LABEL_SQL}, {SALARY_PATTERN_SQL}, 2) AS DECIMAL(12,2)) AS min_amount,
         TRY_CAST(COALESCE(NULLIF(regexp_extract({SALARY_LABEL_SQL}, {SALARY_PATTERN_SQL}, 3), ''),
                           regexp_extract({SALARY_LABEL_SQL}, {SALARY_PATTERN_SQL}, 2)) AS DECIMAL(12,2)) AS max_amount,
         TRY_CAST(NULLIF(regexp_extract({SALARY_LABEL_SQL}, {SALARY_PATTERN_SQL}, 4), '') AS DECIMAL(5,2)) AS months
  FROM silver WHERE regexp_matches({SALARY_LABEL_SQL}, {SALARY_PATTERN_SQL})
),
annual AS (
  SELECT *, ((min_amount + max_amount) / 2)::DOUBLE AS midpoint FROM ranges WHERE period = 'Annuel'
)"""

SALARY_RANGES_SQL = "WITH " + SALARY_RANGES_CTE + """
SELECT offer_id, period, min_amount, max_amount, months FROM ranges"""

SALARY_COVERAGE_SQL = "WITH " + SALARY_RANGES_CTE + f"""
SELECT count(*) AS n_offers,
       count(*) FILTER (WHERE {SALARY_RAW_SQL} IS NOT NULL) AS n_text,
       (SELECT count(*) FROM ranges) AS n_parsed,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {SALARY_RAW_SQL} IS NOT NULL))::DOUBLE / count(*) END AS share_text,
       CASE WHEN count(*) > 0 THEN (SELECT count(*) FROM ranges)::DOUBLE / count(*) END AS share_parsed
FROM silver"""

COMPANY_COVERAGE_SQL = "WITH " + SILVER_CTE + """
SELECT count(*) AS n_offers, count(company_name) AS n_named,
       CASE WHEN count(*) > 0 THEN count(company_name)::DOUBLE / count(*) END AS share
FROM silver"""

SALARY_BY_ROME_CODE_SQL = "WITH " + SALARY_RANGES_CTE + """
SELECT a.rome_code, o.label, count(*) AS n_offers, min(min_amount)::DOUBLE AS min_pay,
       max(max_amount)::DOUBLE AS max_pay, avg(midpoint) AS avg_mid, median(midpoint) AS median_mid
FROM annual a LEFT JOIN occupation_codes o ON o.rome_code = a.rome_code
GROUP BY a.rome_code, o.label"""

DEPARTMENT_SQL = (
    "CASE WHEN regexp_matches(postcode, '^[0-9]{5}$') THEN "
    "CASE WHEN regexp_matches(postcode, '^9[78]') THEN substr(postcode, 1, 3) ELSE substr(postcode, 1, 2) END END"
)

OFFERS_BY_DEPARTMENT_SQL = "WITH " + SILVER_CTE + f""",
counts AS (SELECT {DEPARTMENT_SQL} AS dept_code, count(*) AS n_offers FROM silver GROUP BY 1)
SELECT c.dept_code, d.dept_name, COALESCE(d.in_idf, false) AS in_idf, c.n_offers
FROM counts c LEFT JOIN departments d ON d.dept_code = c.dept_code"""

OFFERS_BY_DEPARTMENT_IDF_SQL = "WITH " + SILVER_CTE + f""",
counts AS (SELECT {DEPARTMENT_SQL} AS dept_code, count(*) AS n FROM silver GROUP BY 1),
idf AS (
  SELECT d.dept_code, d.dept_name, COALESCE(c.n, 0) AS n_offers
  FROM departments d LEFT JOIN counts c ON c.dept_code = d.dept_code WHERE d.in_idf
)
SELECT dept_code, dept_name, n_offers,
       CASE WHEN sum(n_offers) OVER () > 0 THEN n_offers::DOUBLE / sum(n_offers) OVER () END AS share
FROM idf"""

SALARY_BY_DEPARTMENT_SQL = "WITH " + SALARY_RANGES_CTE + f""",
by_dept AS (
  SELECT {DEPARTMENT_SQL} AS dept_code, count(*) AS n_offers, avg(midpoint) AS avg_mid, median(midpoint) AS median_mid
  FROM annual GROUP BY 1
)
SELECT b.dept_code, b.n_offers, b.avg_mid, b.median_mid, COALESCE(d.in_idf, false) AS in_idf
FROM by_dept b LEFT JOIN departments d ON d.dept_code = b.dept_code"""

OFFERS_NEAR_POINT_SQL = "WITH " + SILVER_CTE + """,
located AS (
  SELECT offer_id, postcode,
         TRY_CAST(trim(payload -> 'lieuTravail' ->> 'latitude') AS DOUBLE) AS lat,
         TRY_CAST(trim(payload -> 'lieuTravail' ->> 'longitude') AS DOUBLE) AS lon
  FROM silver
),
dist AS (
  SELECT offer_id, postcode,
         2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(lat - 48.8566) / 2), 2)
           + cos(radians(lat)) * cos(radians(48.8566)) * pow(sin(radians(lon - 2.3522) / 2), 2)))) AS distance_km
  FROM located WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT offer_id, distance_km, postcode FROM dist WHERE distance_km <= 20.0"""

DEPARTMENT_CONTRACT_ROLLUP_SQL = "WITH " + SILVER_CTE + f""",
base AS (SELECT {DEPARTMENT_SQL} AS dept_code, contract_type FROM silver)
SELECT CASE grouping(dept_code, contract_type) WHEN 0 THEN 'cell' WHEN 1 THEN 'department' ELSE 'total' END AS level,
       dept_code, contract_type, count(*) AS n_offers
FROM base GROUP BY ROLLUP (dept_code, contract_type)"""

ROME_PROFILE_SQL = "WITH " + SILVER_CTE + """,
counts AS (SELECT rome_code, count(*) AS n_offers FROM silver GROUP BY rome_code)
SELECT c.rome_code, o.label, COALESCE(o.is_target, false) AS is_target, c.n_offers
FROM counts c LEFT JOIN occupation_codes o ON o.rome_code = c.rome_code"""

OFFER_SKILLS_SQL = "WITH " + SILVER_CTE + """,
skills AS (
  SELECT offer_id,
         unnest(CAST(json_extract(payload, '$.competences') AS JSON[])) AS skill,
         generate_subscripts(CAST(json_extract(payload, '$.competences') AS JSON[]), 1) - 1 AS position
  FROM silver WHERE json_type(payload, '$.competences') = 'ARRAY'
)
SELECT offer_id, position::INTEGER AS position, NULLIF(trim(skill ->> 'code'), '') AS code,
       NULLIF(trim(skill ->> 'libelle'), '') AS label, NULLIF(trim(skill ->> 'code'), '') IS NOT NULL AS is_coded
FROM skills"""

CONTRACT_MIX_BY_KEYWORD_SQL = "WITH " + KEYWORD_OFFERS_CTE.replace(SIGHTINGS_CTE, SILVER_CTE) + """,
joined AS (SELECT k.keyword, k.offer_id, s.contract_type FROM keyword_offers k JOIN silver s USING (offer_id)),
cells AS (SELECT keyword, contract_type, count(*) AS n_offers FROM joined GROUP BY ALL),
totals AS (SELECT keyword, count(*) AS n FROM joined GROUP BY keyword)
SELECT c.keyword, c.contract_type, c.n_offers, c.n_offers::DOUBLE / t.n AS share
FROM cells c JOIN totals t USING (keyword)"""

EMPLOYER_TOP_OFFERS_SQL = "WITH " + KEYWORD_OFFERS_CTE.replace(SIGHTINGS_CTE, SILVER_CTE) + """,
counts AS (SELECT company_name AS employer, count(*) AS n_offers FROM silver WHERE company_name IS NOT NULL GROUP BY 1),
top AS (SELECT * FROM counts ORDER BY n_offers DESC, employer LIMIT 20),
kw AS (
  SELECT s.company_name AS employer, count(DISTINCT k.keyword) AS n_keywords
  FROM silver s JOIN keyword_offers k USING (offer_id) GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY n_offers DESC, employer))::INTEGER AS rank, t.employer, t.n_offers,
       COALESCE(kw.n_keywords, 0) AS n_keywords
FROM top t LEFT JOIN kw USING (employer)"""

DATA_TITLES_CTE = SILVER_CTE + """,
kw_words AS (
  SELECT keyword_id, """ + WORDS_SQL.format(x="keyword") + """ AS kt FROM search_keywords
),
data_titles AS (
  SELECT DISTINCT s.offer_id
  FROM silver s JOIN kw_words k ON len(k.kt) > 0 AND list_has_all(""" + WORDS_SQL.format(x="s.title") + """, k.kt)
),
targets AS (SELECT rome_code FROM occupation_codes WHERE is_target)"""

ROME_CONSISTENCY_SQL = "WITH " + DATA_TITLES_CTE + """,
titled AS (
  SELECT s.rome_code, s.rome_code IN (SELECT rome_code FROM targets) AS is_target
  FROM silver s WHERE s.offer_id IN (SELECT offer_id FROM data_titles)
),
agg AS (
  SELECT count(*) AS n_titles,
         count(*) FILTER (WHERE COALESCE(is_target, false)) AS n_target,
         count(*) FILTER (WHERE rome_code IS NOT NULL AND NOT COALESCE(is_target, false)) AS n_off_target,
         count(*) FILTER (WHERE rome_code IS NULL) AS n_missing
  FROM titled
)
SELECT n_titles, n_target, n_off_target, n_missing,
       CASE WHEN n_target + n_off_target > 0 THEN n_off_target::DOUBLE / (n_target + n_off_target) END AS share_off_target
FROM agg"""

KEYWORD_QUALITY_SQL = "WITH " + DATA_TITLES_CTE + """,
relevant AS (
  SELECT offer_id FROM silver WHERE rome_code IN (SELECT rome_code FROM targets)
  UNION SELECT offer_id FROM data_titles
),
keyword_offers AS (SELECT DISTINCT """ + SLUG_SQL.format(q="query") + """ AS kw_slug, offer_id FROM sightings),
stats AS (
  SELECT k.keyword_id, k.keyword, count(o.offer_id) AS n_returned,
         count(o.offer_id) FILTER (WHERE o.offer_id IN (SELECT offer_id FROM relevant)) AS n_relevant
  FROM search_keywords k LEFT JOIN keyword_offers o ON o.kw_slug = """ + SLUG_SQL.format(q="k.keyword") + """
  GROUP BY k.keyword_id, k.keyword
),
ratios AS (
  SELECT *,
         CASE WHEN (SELECT count(*) FROM relevant) > 0 THEN n_relevant::DOUBLE / (SELECT count(*) FROM relevant) END AS recall,
         CASE WHEN n_returned > 0 THEN n_relevant::DOUBLE / n_returned END AS prec
  FROM stats
),
scored AS (
  SELECT keyword_id, keyword, n_returned, n_relevant, recall, 1.0 - prec AS noise_share,
         CASE WHEN recall + prec > 0 THEN 2 * recall * prec / (recall + prec) END AS f1
  FROM ratios
)
SELECT *, (dense_rank() OVER (ORDER BY f1 DESC NULLS LAST))::INTEGER AS rank FROM scored"""


def salary_trend_by_week(sights: DataFrame, silver: DataFrame) -> DataFrame:
    """Weekly pay of sighted offers per occupation code.

    An offer counts in every week (Monday start) it was sighted, with the
    annual pay midpoint of its silver version; the null code is a group.
    """
    weekly = sights.select(
        F.date_trunc("week", "search_date").cast("date").alias("week_start"), "offer_id"
    ).distinct()
    pay = annual_pay(silver, "rome_code")
    return weekly.join(pay, "offer_id").groupBy("week_start", "rome_code").agg(
        F.count("*").alias("n_offers"),
        F.avg("midpoint").alias("avg_mid"),
        F.percentile("midpoint", 0.5).alias("median_mid"),
    )


SALARY_TREND_BY_WEEK_SQL = "WITH " + SALARY_RANGES_CTE + """,
weekly AS (SELECT DISTINCT date_trunc('week', search_date)::DATE AS week_start, offer_id FROM sightings)
SELECT w.week_start, a.rome_code, count(*) AS n_offers, avg(a.midpoint) AS avg_mid, median(a.midpoint) AS median_mid
FROM weekly w JOIN annual a USING (offer_id)
GROUP BY w.week_start, a.rome_code"""
