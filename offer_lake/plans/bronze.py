"""The bronze offer table: create, conform, append new keys, load, export.

Bronze holds one row per (raw_directory_path, offer_id), partitioned by
``search_date``.  The first write of a key wins: a re-run or a reloaded,
overwritten page adds only keys not stored yet and never rewrites a row.
Appends are an anti join on the key (restricted to the incoming dates, so
only those partitions are read) followed by an insert; a failed job
commits nothing, so a restart loads exactly what is missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offer_lake import schemas, session
from offer_lake.plans.files import add_missing
from offer_lake.sources import landing

KEY = ["raw_directory_path", "offer_id"]
#: Batches whose offers one task writes, about.
TASK_BATCHES = 64


def init_bronze(spark: SparkSession, table: str, location: str) -> None:
    """Create the schema and the partitioned table when absent."""
    db, name = table.split(".", 1)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {db} LOCATION '{location}/{db}.db'")
    cols = ", ".join(f"{c} {t}" for c, t in schemas.BRONZE_COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
        f"PARTITIONED BY (search_date) LOCATION '{location}/{db}.db/{name}'"
    )


def conform_bronze(rows: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Rows cast to the bronze schema; a null required value fails the job.

    The check is part of the write itself (``raise_error``), so a failing
    load aborts before anything is committed.
    """
    loaded = loaded_at or datetime.now(timezone.utc)
    types = dict(schemas.BRONZE_COLUMNS)
    source = {"raw_directory_path": F.col("batch_dir")} if "batch_dir" in rows.columns else {}
    out = []
    for name, typ in schemas.BRONZE_COLUMNS:
        if name == "loaded_at":
            out.append(F.lit(loaded).cast("timestamp").alias(name))
            continue
        col = source.get(name, F.col(name)).cast(types[name])
        checked = F.when(col.isNull(), F.raise_error(F.lit(f"bronze column {name} is null"))).otherwise(col)
        out.append(checked.alias(name))
    return rows.select(*out)


def first_per_key(rows: DataFrame) -> DataFrame:
    """Within each batch, the first array occurrence of every id."""
    return rows.groupBy("batch_dir", "offer_id").agg(
        F.min_by(F.struct(*[c for c in rows.columns if c not in ("batch_dir", "offer_id")]), "position").alias("r")
    ).select("batch_dir", "offer_id", "r.*")


def append_bronze(spark: SparkSession, rows: DataFrame, table: str, loaded_at: datetime | None = None) -> None:
    """Insert the rows whose key is not stored yet."""
    append_unique(spark, first_per_key(rows), table, rows, loaded_at)


def append_unique(
    spark: SparkSession, rows: DataFrame, table: str, dated: DataFrame, loaded_at: datetime | None = None, together: bool = False,
) -> None:
    """:func:`append_bronze` for rows that hold no key twice, whose payloads then need no grouping.

    ``dated`` has every ``search_date`` of the rows, and may have more.  Rows
    of a date that lie ``together`` in few tasks are written by these tasks
    when nothing is stored for any of the dates.
    """
    conformed = conform_bronze(rows, loaded_at)
    # Named dates let Spark see how little is stored for them: nothing, when
    # a day is loaded first, and then no payload is shuffled to find new keys.
    dates = [row.search_date for row in dated.select("search_date").distinct().collect()]
    existing = spark.table(table).where(F.col("search_date").isin(dates)).select(*KEY, "search_date")
    if together and existing.isEmpty():
        fresh = conformed
    else:
        # Rebalance groups rows by date for few files per partition, and lets
        # adaptive execution split a date that holds a large share of the rows.
        fresh = conformed.join(existing, [*KEY, "search_date"], "left_anti").hint("rebalance", "search_date")
    fresh.select(*[c for c, _ in schemas.BRONZE_COLUMNS]).write.insertInto(table)
    spark.catalog.refreshTable(table)


def init_ledger(spark: SparkSession, table: str, location: str) -> str:
    """Create the table of loaded batches beside the bronze ``table`` when absent; returns its name."""
    db, name = f"{table}_batches".split(".", 1)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {db}.{name} (root string, batch_dir string, version string, reason string, loaded_at timestamp) "
        f"USING parquet LOCATION '{location}/{db}.db/{name}'"
    )
    return f"{db}.{name}"


def load_bronze(
    spark: SparkSession,
    root: str,
    table: str,
    location: str,
    strict: bool = True,
    zone_depth: int = 1,
    loaded_at: datetime | None = None,
    dates: Sequence[str] | None = None,
    reread: bool = False,
) -> DataFrame:
    """Create, discover, validate, read and append a landing tree, or its search ``dates`` only.

    Returns the rejected batches (batch_dir, reason).  In strict mode any
    rejection fails the load before anything is loaded; the error names a
    table of all rejected batches.  Otherwise valid batches load whole and
    rejected ones are skipped whole.

    The table ``<table>_batches`` remembers every batch with the size and
    time of its files.  A later run lists the tree but opens only files that
    are new or have changed since; ``reread`` opens all of them.
    """
    init_bronze(spark, table, location)
    session.ensure_checkpoint_dir(spark)
    listed = landing.list_batches(spark, root, zone_depth, dates).checkpoint()
    return load_batches(listed, root, table, location, strict, loaded_at, reread)


def load_batches(
    listed: DataFrame, root: str, table: str, location: str, strict: bool = True,
    loaded_at: datetime | None = None, reread: bool = False,
) -> DataFrame:
    """:func:`load_bronze` for the batches ``listed`` (batch_dir, version) of an existing bronze table."""
    spark = listed.sparkSession
    ledger = init_ledger(spark, table, location)
    place = session.qualified(spark, root)
    known = spark.table(ledger).where(F.col("root") == place).select("batch_dir", "version", "reason").distinct()
    fresh = listed if reread else listed.join(known, ["batch_dir", "version"], "left_anti")
    # Only verdicts are kept: the texts would be written once more, and valid batches are read again instead.
    batches = landing.check_batches(fresh, root).select("dir", "reason").checkpoint()
    read = batches.select(F.col("dir").alias("batch_dir"), "reason").join(listed, "batch_dir")
    unchanged = listed.join(known, ["batch_dir", "version"]).join(read, "batch_dir", "left_anti")
    # Written down before the ledger grows, so that the result stays what this run found.
    rejected = unchanged.unionByName(read).where("reason is not null").select("batch_dir", "reason").checkpoint()
    if strict and not rejected.isEmpty():
        report = session.new_work_dir(spark, "rejected") + "/batches"
        rejected.write.parquet(report)
        raise ValueError(f"landing batches rejected; see the table {report}")
    if batches.isEmpty():
        return rejected
    valid = batches.where("reason is null").select(F.col("dir").alias("batch_dir"))
    rows = landing.first_offer_rows(landing.read_valid_batches(valid, root, -(-valid.count() // TASK_BATCHES)))
    append_unique(spark, rows, table, batches.select(landing.path_date()), loaded_at, together=True)
    # Last, so that a load that was stopped reads its batches again.
    loaded = F.lit(loaded_at or datetime.now(timezone.utc)).cast("timestamp")
    entries = read.select(F.lit(place).alias("root"), "batch_dir", "version", "reason", loaded.alias("loaded_at"))
    entries.join(known, ["batch_dir", "version"], "left_anti").select("root", "batch_dir", "version", "reason", "loaded_at").write.insertInto(ledger)
    spark.catalog.refreshTable(ledger)
    return rejected


def backfill_by_month(
    spark: SparkSession, root: str, table: str, location: str, rejects: str, zone_depth: int = 1,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load a landing tree into bronze one calendar month at a time, the newest first.

    Returns one row per month with its batches, the rejected ones, the rows
    added and the rows stored after it.  The Parquet table ``rejects`` gains
    the rejected batches that it does not hold yet, with their reasons.
    Batches without a possible date in their path belong to no month.  The
    tree is listed once.  A stopped backfill is run again as it is: months
    already loaded add nothing.
    """
    session.ensure_checkpoint_dir(spark)
    month = F.trunc(F.try_to_date(F.regexp_extract("batch_dir", landing.DATE_IN_PATH, 1), "yyyy-MM-dd"), "month")
    listed = landing.list_batches(spark, root, zone_depth).withColumn("month", month).where("month is not null").checkpoint()
    init_bronze(spark, table, location)
    stored = spark.table(table).count()
    runs = []
    for row in listed.groupBy("month").agg(F.count("*").alias("n")).orderBy(F.desc("month")).collect():
        own = listed.where(F.col("month") == F.lit(row.month)).drop("month")
        rejected = load_batches(own, root, table, location, False, loaded_at)
        add_missing(rejected, rejects)
        before, stored = stored, spark.table(table).count()
        runs.append((row.month, row.n, rejected.count(), stored - before, stored))
    return spark.createDataFrame(runs, "month date, n_batches long, n_rejected long, n_rows long, n_stored long")


def export_bronze_jsonl(bronze: DataFrame, path: str) -> None:
    """One compact JSON line per offer, in folders ``search_date=D``.

    Only the exported dates are replaced (dynamic partition overwrite).  Each
    task writes the rows it reads: the stored table lies in files by date, so
    no payload has to move for few files per folder.
    """
    # Payloads are compact JSON text already: one line each.
    lines = bronze.select(F.col("payload").alias("value"), "search_date")
    (
        lines.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("search_date")
        .text(path)
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back: (search_date, offer_id, line)."""
    lines = spark.read.text(path)
    return lines.select(
        F.col("search_date").cast("date").alias("search_date"),
        F.get_json_object("value", "$.id").alias("offer_id"),
        F.col("value").alias("line"),
    )

