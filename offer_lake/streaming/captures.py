"""Structured Streaming jobs over a stream of capture rows.

The source is any streaming DataFrame with the ``captures`` columns, for
example ``spark.readStream.schema(...).parquet(folder)`` over a folder the
collector appends Parquet files to.  Every job keeps its progress and state
in a checkpoint location, so a stop and restart neither loses nor double
counts captures.  Late rows (older ``saved_at`` arriving after newer ones)
are never dropped: no watermark is set, and state is kept per key in the
state store (RocksDB on a cluster).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from offer_lake.functions.text import slug
from offer_lake.operators.captures import result_count
from offer_lake.operators.offers import elements
from offer_lake.plans import bronze as B
from offer_lake.plans import landing_writer as LW

CAPTURE_SCHEMA = (
    "capture_id bigint, query string, range string, search_date date, saved_at timestamp, "
    "method string, url string, request_headers array<struct<name:string,value:string>>, "
    "status_code int, response_headers array<struct<name:string,value:string>>, body string"
)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store.

    These jobs keep one state entry per capture id or offer id forever, so
    the state must live on local disk, not in executor memory.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_capture_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Capture rows from Parquet files appearing in ``folder``, oldest file first."""
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(CAPTURE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# --- hourly counts -------------------------------------------------------

def hourly_capture_counts(stream: DataFrame) -> DataFrame:
    """Captures and returned offers per keyword and UTC hour of ``saved_at``.

    Copies of a capture are dropped by ``capture_id`` (kept in state); the
    hourly aggregate is exact whatever the micro-batch split.
    """
    # Bodies are counted before copies meet, so they are not shuffled.
    counted = stream.select("capture_id", "query", "saved_at", F.coalesce(result_count(F.col("body")), F.lit(0)).alias("n"))
    rows = counted.dropDuplicates(["capture_id"]).select(
        slug("query").alias("keyword"), F.window("saved_at", "1 hour").alias("w"), "n"
    )
    return rows.groupBy("keyword", "w").agg(
        F.count("*").alias("n_captures"), F.sum("n").cast("bigint").alias("n_offers")
    ).select("keyword", F.col("w.start").alias("window_start"), "n_captures", "n_offers")


def run_hourly_capture_counts(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep ``out`` equal to the full hourly table; processes what is available, then stops."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return (
        hourly_capture_counts(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


# --- first sightings -----------------------------------------------------

SIGHTING = "saved_us bigint, capture_id bigint, query string"


def _earliest(key, batches, state):
    """Emits an offer id when it is first seen, and again, marked late, when an
    earlier sighting of it arrives afterwards."""
    known = state.get if state.exists else None
    best = known
    for rows in batches:
        first = rows.sort_values(["saved_us", "capture_id"]).iloc[0]
        found = (int(first.saved_us), int(first.capture_id), first["query"])
        if best is None or found[:2] < tuple(best)[:2]:
            best = found
    if best is not known:
        state.update(best)
        yield pd.DataFrame([(key[0], *best, known is not None)], columns=["offer_id", "saved_us", "capture_id", "query", "late"])


def first_sightings(stream: DataFrame) -> DataFrame:
    """One row per offer id when it is first seen; ``late`` rows correct it.

    Within a micro-batch the earliest sighting counts (ties: smaller capture id).
    """
    seen = elements(stream).select("offer_id", F.unix_micros("saved_at").alias("saved_us"), "capture_id", "query")
    rows = seen.groupBy("offer_id").applyInPandasWithState(
        _earliest, f"offer_id string, {SIGHTING}, late boolean", SIGHTING, "append", GroupStateTimeout.NoTimeout
    )
    return rows.select(
        "offer_id",
        F.timestamp_micros("saved_us").alias("first_saved_at"),
        F.col("capture_id").alias("first_capture_id"),
        F.col("query").alias("first_query"),
        "late",
    )


def run_first_sightings(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append each micro-batch's new offer ids and late corrections under ``out``.

    Seen ids are kept in state, so an id is announced once, restarts
    included.  Each micro-batch writes its own folder, replaced on a replay;
    :func:`read_first_sightings` merges the folders into one row per id.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return (
        first_sightings(stream).writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def read_first_sightings(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(out)
    best = rows.groupBy("offer_id").agg(
        F.min(F.struct("first_saved_at", "first_capture_id", "first_query")).alias("b")
    )
    return best.select("offer_id", "b.*")


# --- captures to bronze --------------------------------------------------

def run_captures_to_bronze(
    stream: DataFrame, landing_root: str, table: str, location: str, checkpoint: str
) -> StreamingQuery:
    """Land every micro-batch and append its valid batches to bronze.

    Bronze keeps the first write of each key, so replaying a micro-batch
    after a failure adds nothing twice.
    """
    spark = stream.sparkSession
    B.init_bronze(spark, table, location)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        LW.land_captures(batch, landing_root)
        B.append_unique(spark, LW.bronze_rows(LW.winners(batch)), table, batch)
        batch.unpersist()

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )
