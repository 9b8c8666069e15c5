"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_SCRATCH_CONF = "spark.offer_lake.scratch.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Times are compared as UTC instants, so the session time zone is UTC.
    Adaptive execution re-plans joins and coalesces partitions from the real
    shuffle sizes, which is what lets small lookups be broadcast only once
    their measured size is known.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # An offer that repeats a JSON key is still an offer; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Rows that hold whole responses reach Python a few megabytes at a time.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, for checkpoints and work tables.

    A cluster names it in ``spark.checkpoint.dir`` (or the job sets
    ``spark.offer_lake.scratch.dir``).  Only when neither is set, as in a
    single-machine session, a private temporary folder is created.
    """
    for key in (_SCRATCH_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="offer-lake-")
    spark.conf.set(_SCRATCH_CONF, path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` has a shared folder to write to."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get())
    path = shared_dir(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the filesystem Spark resolves it on.

    Spark reads a path without a scheme on its default filesystem; naming it
    lets code that opens files itself reach the same place.
    """
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return re.sub(r"^file:/+", "file:///", filesystem.makeQualified(location).toString())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds anything at ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    path = qualified(spark, f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}")
    spark._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark._jvm.java.net.URI(path), spark._jsc.hadoopConfiguration()
    ).mkdirs(spark._jvm.org.apache.hadoop.fs.Path(path))
    return path
