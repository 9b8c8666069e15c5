"""From captured response bodies to sightings, typed offers and silver.

A *sighting* is one offer element of one distinct capture: the element must
be a JSON object with a non-empty string ``id``, and an id repeated inside
one page counts once, at its first position.  Copies of a capture row share
its ``capture_id`` and are folded away by the same aggregation.

The silver table keeps one version per offer id: the newest
``dateActualisation`` (unparseable last), then the newest ``saved_at``, then
the smallest ``capture_id``.  It is built with a single aggregation keyed by
offer id whose partial (map-side) step already collapses repeats, so a
popular offer or keyword never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offer_lake import schemas
from offer_lake.functions import json as J
from offer_lake.functions.text import clean, slug

CAPTURE_KEYS = ["capture_id", "query", "range", "search_date", "saved_at", "status_code"]


def instant(text: Column) -> Column:
    """ISO-8601 text with a full date, read as a UTC instant, or null.

    Spark alone would also read a bare year or a time of day, as today's.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^\d{4}-\d{2}-\d{2}"), trimmed.try_cast("timestamp"))


def elements(captures: DataFrame) -> DataFrame:
    """Every element of every parsable ``resultats`` array, with its position
    and ``offer_id`` (a non-empty string id; other elements are dropped).

    Copies of a capture are not removed here; callers aggregate by
    ``capture_id``.
    """
    parsed = captures.select(
        *CAPTURE_KEYS,
        J.offers(F.col("body")).alias("results"),
    )
    # The outer form plus a filter on the position: a plain posexplode lets
    # the optimizer infer a "results not empty" filter and push it under the
    # scan's repartition, which parses every body twice (once in the scan).
    exploded = parsed.select(
        *CAPTURE_KEYS, F.posexplode_outer("results").alias("position", "e")
    ).where(F.col("position").isNotNull())
    return exploded.select(
        *CAPTURE_KEYS, "position", F.col("e.payload").alias("element"),
        J.string_id(F.col("e.id")).alias("offer_id"),
    ).where(F.length("offer_id") > 0)


def sightings(captures: DataFrame) -> DataFrame:
    """One row per distinct capture and offer id, at the id's first position.

    Columns: capture attributes, ``offer_id``, ``position`` and ``payload``
    (the element's JSON text).
    """
    return elements(captures).groupBy(*CAPTURE_KEYS, "offer_id").agg(
        F.min("position").alias("position"),
        F.min_by("element", "position").alias("payload"),
    )


def _struct_clean(value: Column, schema) -> Column:
    return F.struct(*[clean(value[f.name]).alias(f.name) for f in schema.fields])


def typed_fields(raw: Column) -> list[Column]:
    """The 29 offer fields of ``raw`` (a payload parsed with
    ``schemas.RAW_OFFER``), trimmed, blank as null and typed."""
    place = raw["lieuTravail"]
    salary = raw["salaire"]
    skills = F.transform(
        raw["competences"],
        lambda s: F.struct(
            clean(s["code"]).alias("code"),
            clean(s["libelle"]).alias("libelle"),
            clean(s["exigence"]).alias("exigence"),
        ),
    )
    alternance = F.lower(clean(raw["alternance"]))
    out = [
        clean(raw["intitule"]).alias("intitule"),
        clean(raw["description"]).alias("description"),
        instant(raw["dateCreation"]).alias("dateCreation"),
        instant(raw["dateActualisation"]).alias("dateActualisation"),
        F.when(place.isNotNull(), F.struct(
            clean(place["libelle"]).alias("libelle"),
            clean(place["latitude"]).try_cast("double").alias("latitude"),
            clean(place["longitude"]).try_cast("double").alias("longitude"),
            clean(place["codePostal"]).alias("codePostal"),
            clean(place["commune"]).alias("commune"),
        )).alias("lieuTravail"),
        clean(raw["romeCode"]).alias("romeCode"),
        clean(raw["romeLibelle"]).alias("romeLibelle"),
        clean(raw["appellationlibelle"]).alias("appellationlibelle"),
        F.when(raw["entreprise"].isNotNull(), _struct_clean(raw["entreprise"], schemas.EMPLOYER)).alias("entreprise"),
        clean(raw["typeContrat"]).alias("typeContrat"),
        clean(raw["typeContratLibelle"]).alias("typeContratLibelle"),
        clean(raw["natureContrat"]).alias("natureContrat"),
        clean(raw["experienceExige"]).alias("experienceExige"),
        clean(raw["experienceLibelle"]).alias("experienceLibelle"),
        skills.alias("competences"),
        F.when(salary.isNotNull(), F.struct(
            clean(salary["libelle"]).alias("libelle"),
            clean(salary["commentaire"]).alias("commentaire"),
            clean(salary["complement1"]).alias("complement1"),
            clean(salary["complement2"]).alias("complement2"),
            F.transform(salary["listeComplements"], lambda x: clean(x)).alias("listeComplements"),
        )).alias("salaire"),
        clean(raw["dureeTravailLibelle"]).alias("dureeTravailLibelle"),
        clean(raw["dureeTravailLibelleConverti"]).alias("dureeTravailLibelleConverti"),
        F.when(alternance == "true", True).when(alternance == "false", False).alias("alternance"),
        clean(raw["nombrePostes"]).try_cast("int").alias("nombrePostes"),
        clean(raw["qualificationCode"]).alias("qualificationCode"),
        clean(raw["qualificationLibelle"]).alias("qualificationLibelle"),
        clean(raw["secteurActivite"]).alias("secteurActivite"),
        clean(raw["secteurActiviteLibelle"]).alias("secteurActiviteLibelle"),
    ]
    out += [raw[name].alias(name) for name in schemas.JSON_TEXT_FIELDS]
    return out


def select_typed(df: DataFrame, payload: Column, *keep: Column | str) -> DataFrame:
    """The ``keep`` columns of ``df`` and the typed offer fields of ``payload``.

    The payload is parsed once per row.  The parsed struct passes through a
    one-element ``inline``, which the optimizer cannot see through; otherwise
    it copies the parse into every field's expression and then narrows each
    copy to one field, parsing the whole payload once per field.
    """
    parsed = df.select(
        *keep, F.inline(F.array(F.struct(F.from_json(payload, schemas.RAW_OFFER).alias("_raw"))))
    )
    return parsed.select(*[c for c in parsed.columns if c != "_raw"], *typed_fields(F.col("_raw")))


def type_offers(captures: DataFrame) -> DataFrame:
    """Every sighting parsed into the typed offer fields, with provenance."""
    s = sightings(captures)
    return select_typed(
        s, F.col("payload"),
        "capture_id", "offer_id", "query", "range", "search_date", "saved_at", "position",
    )


def _version_order(s: DataFrame) -> Column:
    """Sort key of a sighting: the largest is the version silver keeps."""
    updated = instant(F.get_json_object("payload", "$.dateActualisation"))
    return F.struct(
        updated.isNotNull().alias("has_date"),
        updated.alias("date_updated"),
        F.col("saved_at"),
        (-F.col("capture_id")).alias("neg_capture"),
        (-F.col("position")).alias("neg_position"),
    )


def choose_versions(sights: DataFrame) -> DataFrame:
    """One row per offer id: the kept sighting and sighting statistics.

    Sightings are already unique per capture and id, so ``n_sightings`` is a
    plain count.
    """
    ranked = sights.select("*", _version_order(sights).alias("order"))
    return ranked.groupBy("offer_id").agg(
        F.max_by(
            F.struct("capture_id", "query", "range", "search_date", "saved_at", "position", "payload"),
            "order",
        ).alias("kept"),
        F.max("order").alias("order"),
        F.min("saved_at").alias("first_seen"),
        F.max("saved_at").alias("last_seen"),
        F.count("*").alias("n_sightings"),
    )


def dedupe_offers(captures: DataFrame) -> DataFrame:
    """Which sighting represents each offer id, and how many versions exist.

    ``n_versions`` counts distinct ``dateActualisation`` texts.  Payloads stay
    behind: only the sort keys and dates are shuffled.
    """
    sights = sightings(captures)
    dated = sights.select(
        "offer_id", _version_order(sights).alias("order"),
        F.get_json_object("payload", "$.dateActualisation").alias("date_text"),
    )
    kept = dated.groupBy("offer_id").agg(F.max("order").alias("order"), F.count_distinct("date_text").alias("n_versions"))
    return kept.select(
        "offer_id",
        (-F.col("order.neg_capture")).alias("capture_id"),
        F.col("order.saved_at").alias("saved_at"),
        F.col("order.date_updated").alias("date_updated"),
        "n_versions",
    )


def silver_offers(captures: DataFrame) -> DataFrame:
    """The silver table: one typed row per offer id with provenance.

    Besides the 29 typed fields (nested as in the payload) it carries the
    flat columns most gold tables use, the kept sighting's provenance and
    the offer's whole payload text.
    """
    return _typed_versions(
        choose_versions(sightings(captures)),
        ["capture_id", "query", "range", "search_date", "saved_at", "position", "payload"],
    )


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """The silver table built from stored bronze rows; empty ids are left out.

    The newest version wins as in :func:`silver_offers`; what is still equal
    goes to the smallest directory path.
    """
    named = bronze.where("offer_id <> ''")
    updated = instant(F.get_json_object("payload", "$.dateActualisation"))
    provenance = ["raw_directory_path", "query", "range", "search_date", "saved_at", "payload"]
    newest_first = F.struct(updated.isNull(), -F.unix_micros(updated), -F.unix_micros("saved_at"), F.col("raw_directory_path"))
    versions = named.withColumn("order", newest_first).groupBy("offer_id").agg(
        F.min_by(F.struct(*provenance), "order").alias("kept"),
        F.min("saved_at").alias("first_seen"), F.max("saved_at").alias("last_seen"), F.count("*").alias("n_sightings"),
    )
    return _typed_versions(versions, provenance)


def _typed_versions(versions: DataFrame, provenance: list[str]) -> DataFrame:
    """Typed fields, flat columns and ``provenance`` of each offer's ``kept`` row."""
    typed = select_typed(
        versions, F.col("kept.payload"),
        "offer_id", "first_seen", "last_seen", "n_sightings", *[F.col(f"kept.{name}").alias(name) for name in provenance],
    )
    nested = [c for c in typed.columns if c in OFFER_FIELDS and c != "alternance"]
    return typed.select(
        "offer_id",
        F.col("intitule").alias("title"),
        F.col("romeCode").alias("rome_code"),
        F.col("entreprise.nom").alias("company_name"),
        F.col("typeContrat").alias("contract_type"),
        F.col("lieuTravail.codePostal").alias("postcode"),
        F.col("dateCreation").alias("date_created"),
        F.col("dateActualisation").alias("date_updated"),
        "alternance",
        F.col("nombrePostes").alias("positions"),
        "first_seen", "last_seen", "n_sightings",
        *nested, *provenance,
    )


OFFER_FIELDS = [f.name for f in schemas.RAW_OFFER.fields if f.name != "id"]

SILVER_COLUMNS = [
    "offer_id", "title", "rome_code", "company_name", "contract_type", "postcode",
    "date_created", "date_updated", "alternance", "positions", "first_seen",
    "last_seen", "n_sightings",
]


def query_keywords(captures: DataFrame) -> DataFrame:
    """(query, keyword): every distinct query text with its slug.

    Read from the ``query`` column alone, so it costs a one-column scan
    and a small aggregate; joined back, it gives any table its keyword
    without applying the slug function row by row.
    """
    return captures.select("query").distinct().withColumn("keyword", slug("query"))


def with_keywords(df: DataFrame, captures: DataFrame, query_col: str = "query") -> DataFrame:
    """``df`` with ``keyword``, the slug of its ``query_col``."""
    kw = query_keywords(captures).withColumnRenamed("query", query_col)
    return df.join(kw, query_col, "left")


def offer_query_map(captures: DataFrame) -> DataFrame:
    """Bridge table: which search (query as typed, date, range) returned which offer."""
    return sightings(captures).select(
        "offer_id", F.col("query").alias("source_query"), "search_date", "range"
    ).distinct()


# --- reference SQL (DuckDB) ------------------------------------------------
# The same definitions written as plain SQL over the stored tables; tests
# compare the Spark jobs with them.

SIGHTINGS_CTE = """
cap AS (
  SELECT DISTINCT ON (capture_id) capture_id, query, "range", search_date, saved_at, status_code, body
  FROM captures
),
elem AS (
  SELECT capture_id, query, "range", search_date, saved_at, status_code,
         unnest(CAST(json_extract(body, '$.resultats') AS JSON[])) AS element,
         generate_subscripts(CAST(json_extract(body, '$.resultats') AS JSON[]), 1) - 1 AS position
  FROM cap
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.resultats') = 'ARRAY'
),
sightings AS (
  SELECT capture_id, query, "range", search_date, saved_at, status_code,
         element ->> 'id' AS offer_id, min(position) AS position, arg_min(element, position) AS payload
  FROM elem
  WHERE json_type(element) = 'OBJECT' AND json_type(element, '$.id') = 'VARCHAR'
    AND length(element ->> 'id') > 0
  GROUP BY ALL
)"""

SILVER_CTE = SIGHTINGS_CTE + """,
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY offer_id ORDER BY
             TRY_CAST(trim(payload ->> 'dateActualisation') AS TIMESTAMPTZ) DESC NULLS LAST,
             saved_at DESC, capture_id, position) AS rn,
         min(saved_at) OVER (PARTITION BY offer_id) AS first_seen,
         max(saved_at) OVER (PARTITION BY offer_id) AS last_seen,
         count(*) OVER (PARTITION BY offer_id) AS n_sightings
  FROM sightings
),
silver AS (
  SELECT offer_id,
         NULLIF(trim(payload ->> 'intitule'), '') AS title,
         NULLIF(trim(payload ->> 'romeCode'), '') AS rome_code,
         NULLIF(trim(payload -> 'entreprise' ->> 'nom'), '') AS company_name,
         NULLIF(trim(payload ->> 'typeContrat'), '') AS contract_type,
         NULLIF(trim(payload -> 'lieuTravail' ->> 'codePostal'), '') AS postcode,
         TRY_CAST(trim(payload ->> 'dateCreation') AS TIMESTAMPTZ) AS date_created,
         TRY_CAST(trim(payload ->> 'dateActualisation') AS TIMESTAMPTZ) AS date_updated,
         CASE lower(trim(payload ->> 'alternance')) WHEN 'true' THEN true WHEN 'false' THEN false END AS alternance,
         TRY_CAST(trim(payload ->> 'nombrePostes') AS INTEGER) AS positions,
         first_seen, last_seen, n_sightings, capture_id, saved_at, payload
  FROM ranked WHERE rn = 1
)"""

SILVER_OFFERS_SQL = "WITH " + SILVER_CTE + """
SELECT offer_id, title, rome_code, company_name, contract_type, postcode, date_created, date_updated,
       alternance, positions, first_seen, last_seen, n_sightings
FROM silver"""

DEDUPE_OFFERS_SQL = "WITH " + SILVER_CTE + """,
versions AS (
  SELECT offer_id, count(DISTINCT payload ->> 'dateActualisation') AS n_versions FROM sightings GROUP BY offer_id
)
SELECT s.offer_id, s.capture_id, s.saved_at, s.date_updated, v.n_versions
FROM silver s JOIN versions v USING (offer_id)"""

OFFER_QUERY_MAP_SQL = "WITH " + SIGHTINGS_CTE + """
SELECT DISTINCT offer_id, query AS source_query, search_date, "range" FROM sightings"""
