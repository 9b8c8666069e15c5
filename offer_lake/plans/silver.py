"""Stored tables keyed by offer id, and merging new captures into them.

A table grows by runs.  The first run writes every row; a later one appends
the rows of the offers it touches and leaves all stored files as they are.
Readers take each offer from the last run that wrote it.  The ids of later
runs are few beside the table, so Spark broadcasts them once it has measured
them and no stored payload is shuffled.  :func:`compact` writes a table of
many runs anew as one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.operators import offers as O
from offer_lake.operators.history import version_intervals


def _order(df: DataFrame) -> F.Column:
    """The version ordering silver uses, rebuilt from stored columns."""
    return F.struct(
        F.col("date_updated").isNotNull(), F.col("date_updated"), F.col("saved_at"),
        -F.col("capture_id"), -F.col("position"),
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write an offer-keyed table at ``path``, which must not exist yet.

    The number of tasks and files follows the size of the data.
    """
    df.withColumn("run", F.lit(0)).hint("rebalance").write.partitionBy("run").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of every offer as the last run that touched it wrote them."""
    stored = spark.read.parquet(path)
    later = stored.where("run > 0").groupBy("offer_id").agg(F.max("run").alias("latest"))
    current = stored.join(later, "offer_id", "left").where("latest is null or run = latest")
    return current.drop("run", "latest")


def _append_run(rows: DataFrame, path: str) -> None:
    """Store all rows of the offers in ``rows`` as the newest run."""
    last = rows.sparkSession.read.parquet(path).agg(F.max("run")).first()[0] or 0
    rows.withColumn("run", F.lit(last + 1)).hint("rebalance").write.mode("append").partitionBy("run").parquet(path)


def store_changes(rows: DataFrame, path: str, identity: list[str]) -> None:
    """Bring the table at ``path`` to the state ``rows``, one row per offer.

    Only offers whose ``identity`` columns, which are never null, differ from
    what is stored are written, as a new run; nothing is written if none does.
    """
    spark = rows.sparkSession
    if not session.exists(spark, path):
        write_table(rows, path)
        return
    session.ensure_checkpoint_dir(spark)
    changed = rows.join(read_table(spark, path).select(*identity), identity, "left_anti").checkpoint()
    if not changed.isEmpty():
        _append_run(changed.select(*read_table(spark, path).columns), path)


def compact(spark: SparkSession, path: str, target: str) -> None:
    """Write the table at ``path`` to ``target`` as a single run."""
    write_table(read_table(spark, path), target)


def upsert_silver(spark: SparkSession, path: str, increment: DataFrame) -> DataFrame:
    """Merge the sightings of ``increment`` (capture rows) into the silver table at ``path``.

    For each touched id the kept version is the one silver would choose over
    all sightings of both; first and last seen are the extremes and
    sightings add up.  ``<path>/_runs`` gains a row with the counts of
    inserted and updated ids.  Returns the merged table as read back.
    """
    session.ensure_checkpoint_dir(spark)
    stored = read_table(spark, path)
    cols = stored.columns
    # The increment's silver feeds two branches; write it once.
    new = O.silver_offers(increment).select(*cols).checkpoint()
    both = stored.join(new.select("offer_id"), "offer_id", "left_semi").select(*cols, F.lit(True).alias("was_stored")).union(
        new.withColumn("was_stored", F.lit(False))
    )
    merged = both.groupBy("offer_id").agg(
        F.max_by(F.struct(*[c for c in cols if c not in ("offer_id", "first_seen", "last_seen", "n_sightings")]),
                 _order(both)).alias("v"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_sightings").alias("n_sightings"),
        F.bool_or("was_stored").alias("was_stored"),
    ).select("offer_id", "v.*", "first_seen", "last_seen", "n_sightings", "was_stored").checkpoint()
    _append_run(merged.select(*cols), path)
    merged.agg(
        F.count_if(~F.col("was_stored")).alias("n_inserted"),
        F.count_if(F.col("was_stored")).alias("n_updated"),
    ).withColumn("run_at", F.lit(datetime.now(timezone.utc)).cast("timestamp")).write.mode("append").parquet(f"{path}/_runs")
    return read_table(spark, path)


def write_offer_query_map(mapping: DataFrame, path: str) -> None:
    """Write the bridge table partitioned by search date; dates written are replaced."""
    (
        mapping.hint("rebalance", "search_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("search_date")
        .parquet(path)
    )


def merge_version_history(spark: SparkSession, path: str, versions: DataFrame) -> DataFrame:
    """Merge new (offer_id, valid_from, first_seen, n_sightings) rows into the history table.

    The first call creates the table.  Later ones combine the stored versions
    of the offers they touch with the new ones (earliest first sighting,
    sightings added up) and append those offers' new validity intervals.
    Returns the table as read back.
    """
    session.ensure_checkpoint_dir(spark)
    if not session.exists(spark, path):
        write_table(version_intervals(versions), path)
        return read_table(spark, path)
    stored = read_table(spark, path)
    keep = ["offer_id", "valid_from", "first_seen", "n_sightings"]
    new = versions.select(*keep).checkpoint()
    touched = stored.join(new.select("offer_id").distinct(), "offer_id", "left_semi").select(*keep)
    merged = touched.union(new).groupBy("offer_id", "valid_from").agg(
        F.min("first_seen").alias("first_seen"), F.sum("n_sightings").alias("n_sightings")
    )
    _append_run(version_intervals(merged).select(*stored.columns), path)
    return read_table(spark, path)
