"""Reading a landing tree: batch discovery, validation and offer rows.

Layout below a landing root::

    <zone>/offres_api/offres/search_date=D/query=SLUG/range=R/{response,headers,request,metadata}.json

A *batch* is a directory exactly three levels below an offers root
(``<zone>/offres_api/offres``) that holds non-empty ``response.json`` and
``metadata.json``.  ``zone_depth`` is the number of path levels above
``offres_api`` (1 for zoned roots, 0 for a root written by one collector).

The executors list the tree folder by folder and then read the files, so the
driver never holds the list; only the two files that matter are read, and
only those of the wanted dates.  Paths are parsed by hand rather than by
partition discovery, so ``query=`` directories are never mistaken for columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offer_lake import schemas
from offer_lake.functions import json as J
from offer_lake.functions.text import slug
from offer_lake.operators.offers import instant
from offer_lake.operators.ordering import rank_within
from offer_lake.plans.files import list_tree, read_documents

RESPONSE = "response.json"
METADATA = "metadata.json"
DOCUMENTS = (RESPONSE, "headers.json", "request.json", METADATA)

# Date of a batch: the first search_date=yyyy-MM-dd in its path, any case.
DATE_IN_PATH = r"(?i)search_date=(\d{4}-\d{2}-\d{2})"

# A folder that Spark's own readers skip.
HIDDEN = r"(^|/)(\.|_[^/=]*/)"

REASONS = [
    "missing_search_date", "incomplete", "malformed_json", "missing_results",
    "missing_offer_id", "missing_metadata_field", "invalid_value",
]


def batch_files(
    spark: SparkSession, root: str, dates: Sequence[str] | None = None, names: Sequence[str] = (RESPONSE, METADATA)
) -> DataFrame:
    """Non-empty files called one of ``names`` below ``root``: rel_path, dir, name, size_bytes, modified_ns.

    Hidden folders are skipped.  ``dates`` (``yyyy-MM-dd``) keeps the files
    of those search dates; a missing root gives no rows.
    """
    files = list_tree(spark, root).where("size_bytes > 0").select(
        "rel_path",
        F.regexp_extract("rel_path", r"^(.*)/[^/]*$", 1).alias("dir"),
        F.regexp_extract("rel_path", r"([^/]*)$", 1).alias("name"),
        "size_bytes", "modified_ns",
    ).where(F.col("name").isin(*names) & ~F.col("rel_path").rlike(HIDDEN))
    if dates is None:
        return files
    return files.where(F.regexp_extract("dir", DATE_IN_PATH, 1).isin(*dates))


def at_batch_depth(dir_col: Column, zone_depth: int) -> Column:
    """True for a directory exactly three levels below an offers root."""
    parts = F.split(dir_col, "/")
    return (
        (F.size(parts) == zone_depth + 5)
        & (F.try_element_at(parts, F.lit(zone_depth + 1)) == F.lit("offres_api"))
        & (F.try_element_at(parts, F.lit(zone_depth + 2)) == F.lit("offres"))
    )


def list_batches(spark: SparkSession, root: str, zone_depth: int = 1, dates: Sequence[str] | None = None) -> DataFrame:
    """(batch_dir, version) of every complete batch directory; ``version`` changes with size and time of its files."""
    files = batch_files(spark, root, dates).where(at_batch_depth(F.col("dir"), zone_depth))
    # Without a time, files count as changed in every listing.
    changed = F.coalesce("modified_ns", F.unix_micros(F.current_timestamp()))
    state = F.concat_ws(" ", "name", "size_bytes", changed)
    batches = files.groupBy(F.col("dir").alias("batch_dir")).agg(F.array_sort(F.collect_list(state)).alias("files"))
    return batches.where(F.size("files") == 2).select("batch_dir", F.array_join("files", ", ").alias("version"))


def discover_batches(
    spark: SparkSession, root: str, zone_depth: int = 1, dates: Sequence[str] | None = None
) -> DataFrame:
    """Complete batch directories, numbered in text order of their path."""
    ranked = rank_within(list_batches(spark, root, zone_depth, dates), group=[], order=["batch_dir"], out="ordinal")
    return ranked.select("batch_dir", (F.col("ordinal") + 1).alias("ordinal"))


def _response_facts(text: Column) -> Column:
    return J.once(J.offers(text), lambda offers: F.struct(
        F.when(offers.isNotNull(), True).otherwise(J.is_json(text)).alias("valid"),
        offers.isNotNull().alias("has_results"),
        F.exists(offers, lambda e: e["id"].isNull()).alias("missing_id"),
        F.exists(offers, lambda e: J.string_id(e["id"]).isNull()).alias("bad_id"),
    ))


def _reason() -> Column:
    """First reason to reject a directory with columns dir, response, facts and metadata; null if valid."""
    r = F.col("facts")
    meta = F.from_json("metadata", schemas.METADATA)
    keys = F.json_object_keys("metadata")
    path_date = F.regexp_extract("dir", DATE_IN_PATH, 1)
    needed = ["query", "range", "source", "saved_at"]
    has_all = F.forall(F.array(*[F.lit(k) for k in needed]), lambda k: F.coalesce(F.array_contains(keys, k), F.lit(False)))
    any_null = F.lit(False)
    for k in needed:
        any_null = any_null | meta[k].isNull()
    return (
        F.when(~F.col("dir").rlike(DATE_IN_PATH), "missing_search_date")
        .when(F.col("response").isNull() | F.col("metadata").isNull(), "incomplete")
        .when(~r["valid"] | ~J.is_json(F.col("metadata")), "malformed_json")
        .when(~r["has_results"], "missing_results")
        .when(r["missing_id"], "missing_offer_id")
        .when(~has_all, "missing_metadata_field")
        .when(
            r["bad_id"] | any_null
            | F.try_to_date(path_date, "yyyy-MM-dd").isNull()
            | instant(meta["saved_at"]).isNull(),
            "invalid_value",
        )
    )


def checked_batches(spark: SparkSession, root: str, dates: Sequence[str] | None = None) -> DataFrame:
    """Every directory holding a response or metadata file: dir, both texts, and the reason to reject it."""
    return check_files(batch_files(spark, root, dates), root)


def _both_files(batches: DataFrame) -> DataFrame:
    return batches.select(F.col("batch_dir").alias("dir"), F.explode(F.array(F.lit(RESPONSE), F.lit(METADATA))).alias("name"))


def check_batches(batches: DataFrame, root: str) -> DataFrame:
    """Like :func:`checked_batches` for the complete batch directories ``batch_dir`` alone."""
    return check_files(_both_files(batches), root)


def read_valid_batches(batches: DataFrame, root: str, tasks: int) -> DataFrame:
    """Like :func:`check_batches` for directories known to be valid, read in order of their paths by ``tasks`` tasks.

    So a search date lies in few tasks.
    """
    return read_documents(_both_files(batches), root, (RESPONSE, METADATA), tasks).withColumn("reason", F.lit(None).cast("string"))


def check_files(files: DataFrame, root: str) -> DataFrame:
    """The directories of ``files`` (dir, name): dir, both texts, and the reason to reject it."""
    pairs = read_documents(files, root, (RESPONSE, METADATA))
    return pairs.withColumn("facts", _response_facts(F.col("response"))).withColumn("reason", _reason()).drop("facts")


def complete_batches(checked: DataFrame, zone_depth: int = 1) -> DataFrame:
    """The rows of ``checked`` that are batches: at batch depth, with both files."""
    return checked.where(at_batch_depth(F.col("dir"), zone_depth) & F.col("response").isNotNull() & F.col("metadata").isNotNull())


def rejected(checked: DataFrame) -> DataFrame:
    """(batch_dir, reason) of what ``checked`` rejects."""
    return checked.where(F.col("reason").isNotNull()).select(F.col("dir").alias("batch_dir"), "reason")


def validate_batches(spark: SparkSession, root: str, dates: Sequence[str] | None = None) -> DataFrame:
    """Rejected batches with the first failing reason.

    Every directory holding a non-empty response or metadata file is a
    candidate, at any depth.
    """
    return rejected(checked_batches(spark, root, dates))


def path_date() -> Column:
    """Search date in the path ``dir``; null when it is impossible."""
    return F.try_to_date(F.regexp_extract("dir", DATE_IN_PATH, 1), "yyyy-MM-dd").alias("search_date")


def _batch_columns() -> list[Column]:
    """What every offer of a batch takes from its directory and metadata."""
    meta = F.from_json("metadata", schemas.METADATA)
    return [
        F.col("dir").alias("batch_dir"),
        path_date(),
        meta["query"].alias("query"),
        meta["range"].alias("range"),
        meta["source"].alias("source"),
        instant(meta["saved_at"]).alias("saved_at"),
    ]


def offer_rows(batches: DataFrame) -> DataFrame:
    """One row per offer element of the valid batches among ``batches``."""
    rows = batches.where(F.col("reason").isNull()).select(
        *_batch_columns(), F.posexplode(J.offers(F.col("response"))).alias("position", "e"),
    )
    return rows.select(
        "batch_dir",
        F.col("position").cast("int").alias("position"),
        J.string_id(F.col("e.id")).alias("offer_id"),
        "search_date", "query", "range", "source", "saved_at", "e.payload",
    )


def first_offer_rows(batches: DataFrame) -> DataFrame:
    """Like :func:`offer_rows`, but an id that a batch repeats counts once, at its first position."""
    rows = batches.where(F.col("reason").isNull()).select(
        *_batch_columns(), F.inline_outer(J.first_of_each_id(J.offers(F.col("response")))),
    )
    return rows.where("position is not null")


def read_landing(
    spark: SparkSession, root: str, zone_depth: int = 1, dates: Sequence[str] | None = None
) -> DataFrame:
    """One row per offer element of every valid discovered batch."""
    return offer_rows(complete_batches(checked_batches(spark, root, dates), zone_depth))


def _member(text: str, name: str) -> Column:
    """The top-level value ``name`` of a JSON object as JSON text; null when absent or null."""
    value = F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant")
    return F.nullif(F.to_json(value), F.lit("null"))


def _header(text: str, name: str) -> Column:
    """Like :func:`_member`, with ``name`` in any letter case."""
    entries = F.map_entries(F.from_json(text, "map<string,variant>"))
    found = F.get(F.filter(entries, lambda entry: F.lower(entry["key"]) == name), F.lit(0))
    return F.nullif(F.to_json(found["value"]), F.lit("null"))


def consistency_audit(
    spark: SparkSession, root: str, zone_depth: int = 1, dates: Sequence[str] | None = None
) -> DataFrame:
    """(batch_dir, problem): where the documents of a batch disagree with one another or with their directory.

    ``unreadable_*`` names a document that is missing or not a JSON object;
    the comparisons that need it are left out.
    """
    files = batch_files(spark, root, dates, DOCUMENTS).where(at_batch_depth(F.col("dir"), zone_depth))
    documents = [name.removesuffix(".json") for name in DOCUMENTS]
    batches = read_documents(files, root, DOCUMENTS).where("response is not null and metadata is not null")
    keyed = batches.select("*", *[
        J.object_keys(F.col(document)).alias(f"{document}_keys") for document in documents
    ])
    meta = F.from_json("metadata", schemas.METADATA)
    read = keyed.withColumn("slug", slug(meta["query"])).withColumn("meta_range", meta["range"])
    levels = F.split("dir", "/")
    readable = {document: F.col(f"{document}_keys").isNotNull() for document in documents}
    has_results = F.array_contains("response_keys", "resultats")
    counted = F.when(has_results, J.body_fields(F.col("response"))["n_results"]).otherwise(0).cast("string")
    sent = F.json_object_keys(F.get_json_object("request", "$.headers"))

    def differs(a: Column, b: Column) -> Column:
        return ~F.coalesce(a == b, F.lit(False))

    problems = [(f"unreadable_{document}", ~readable[document]) for document in documents] + [
        ("result_count", readable["response"] & readable["metadata"] & differs(_member("metadata", "result_count"), counted)),
        *[(name, readable["headers"] & readable["metadata"]
           & ~_member("metadata", name).eqNullSafe(_header("headers", name.replace("_", "-"))))
          for name in ("content_range", "accept_range")],
        ("query", readable["metadata"] & differs(F.get(levels, F.lit(zone_depth + 3)), F.concat(F.lit("query="), "slug"))),
        ("range", readable["metadata"] & differs(F.get(levels, F.lit(zone_depth + 4)), F.concat(F.lit("range="), "meta_range"))),
        ("authorization", readable["request"] & F.coalesce(
            F.exists(sent, lambda name: F.lower(name) == "authorization"), F.lit(False))),
    ]
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in problems]))
    return read.select(F.col("dir").alias("batch_dir"), F.explode(found).alias("problem"))


def landing_orphan_files(spark: SparkSession, root: str, zone_depth: int = 1) -> DataFrame:
    """Files outside every discovered batch: stray names, wrong depth, incomplete batches.

    The listing includes hidden and empty files, which the batch scan skips.
    """
    files = list_tree(spark, root).select(
        "rel_path", "size_bytes",
        F.regexp_extract("rel_path", r"^(.*)/[^/]*$", 1).alias("dir"),
        F.regexp_extract("rel_path", r"([^/]*)$", 1).alias("name"),
    )
    batches = discover_batches(spark, root, zone_depth).select(F.col("batch_dir").alias("dir"))
    orphans = files.join(batches, "dir", "left_anti")
    kind = (
        F.when(~F.col("name").isin(*DOCUMENTS), "stray")
        .when(~at_batch_depth(F.col("dir"), zone_depth), "wrong_depth")
        .otherwise("incomplete")
    )
    return orphans.select(F.col("rel_path").alias("file_path"), kind.alias("kind"), "size_bytes")
