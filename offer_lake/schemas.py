"""Schemas of the stored documents and tables.

Offer payloads are parsed with string leaves and typed afterwards, so that a
value of an unexpected JSON type becomes null instead of failing the row.
The nested key spellings follow the search API as captured.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

WORKPLACE = T.StructType([
    T.StructField("libelle", S),
    T.StructField("latitude", S),
    T.StructField("longitude", S),
    T.StructField("codePostal", S),
    T.StructField("commune", S),
])

EMPLOYER = T.StructType([
    T.StructField("nom", S),
    T.StructField("entrepriseAdaptee", S),
    T.StructField("description", S),
])

SKILL = T.StructType([
    T.StructField("code", S),
    T.StructField("libelle", S),
    T.StructField("exigence", S),
])

SALARY = T.StructType([
    T.StructField("libelle", S),
    T.StructField("commentaire", S),
    T.StructField("complement1", S),
    T.StructField("complement2", S),
    T.StructField("listeComplements", T.ArrayType(S)),
])

# The offer object with every leaf read as text.
RAW_OFFER = T.StructType([
    T.StructField("id", S),
    T.StructField("intitule", S),
    T.StructField("description", S),
    T.StructField("dateCreation", S),
    T.StructField("dateActualisation", S),
    T.StructField("lieuTravail", WORKPLACE),
    T.StructField("romeCode", S),
    T.StructField("romeLibelle", S),
    T.StructField("appellationlibelle", S),
    T.StructField("entreprise", EMPLOYER),
    T.StructField("typeContrat", S),
    T.StructField("typeContratLibelle", S),
    T.StructField("natureContrat", S),
    T.StructField("experienceExige", S),
    T.StructField("experienceLibelle", S),
    T.StructField("competences", T.ArrayType(SKILL)),
    T.StructField("salaire", SALARY),
    T.StructField("dureeTravailLibelle", S),
    T.StructField("dureeTravailLibelleConverti", S),
    T.StructField("alternance", S),
    T.StructField("contact", S),
    T.StructField("agence", S),
    T.StructField("nombrePostes", S),
    T.StructField("qualificationCode", S),
    T.StructField("qualificationLibelle", S),
    T.StructField("secteurActivite", S),
    T.StructField("secteurActiviteLibelle", S),
    T.StructField("origineOffre", S),
    T.StructField("contexteTravail", S),
])

# Top-level offer keys kept as JSON text because their inner keys vary.
JSON_TEXT_FIELDS = ("contact", "agence", "origineOffre", "contexteTravail")

# Columns of the bronze offer table, in table order; ``search_date`` is the
# partition column and therefore last.
BRONZE_COLUMNS = [
    ("raw_directory_path", "STRING"),
    ("offer_id", "STRING"),
    ("query", "STRING"),
    ("range", "STRING"),
    ("source", "STRING"),
    ("saved_at", "TIMESTAMP"),
    ("loaded_at", "TIMESTAMP"),
    ("payload", "STRING"),
    ("search_date", "DATE"),
]

BRONZE_REQUIRED = [
    "raw_directory_path", "offer_id", "search_date", "query", "range",
    "source", "saved_at", "payload",
]

METADATA = T.StructType([
    T.StructField("source", S),
    T.StructField("endpoint", S),
    T.StructField("query", S),
    T.StructField("range", S),
    T.StructField("status_code", S),
    T.StructField("content_range", S),
    T.StructField("accept_range", S),
    T.StructField("result_count", S),
    T.StructField("saved_at", S),
])
