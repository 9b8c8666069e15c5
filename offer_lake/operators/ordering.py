"""Ordered operations that stay balanced when one group is very large."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offer_lake import session


def _slices(df: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    """Rows range partitioned on ``keys`` with their slice number.

    Range bounds come from sampling at run time, so two evaluations could
    cut different slices; the sliced rows are therefore written once to the
    shared checkpoint folder and every later step reads the same slices.
    """
    spark = df.sparkSession
    session.ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id()).checkpoint()


def previous_in_group(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same group.

    Equivalent to ``lag(value) over (partition by group order by order)``,
    but a single hot group is not sorted in one task: rows are range
    partitioned on (group, order), the lag is taken inside each slice, and
    the first row of a slice takes the last value of the slice before it
    from a small per-slice summary.  ``order`` must make rows unique within
    a group.
    """
    sliced = _slices(df, [*group, *order], partitions)
    local = Window.partitionBy("_slice", *group).orderBy(*order)
    with_lag = sliced.withColumn(out, F.lag(value).over(local)).withColumn(
        "_first", F.row_number().over(local) == 1
    )
    order_struct = F.struct(*order)
    tails = sliced.groupBy("_slice", *group).agg(F.max_by(value, order_struct).alias("_tail"))
    before = Window.partitionBy(*group).orderBy("_slice")
    carry = tails.select(
        "_slice", *group, F.lag("_tail").over(before).alias("_carry")
    )
    joined = with_lag.join(carry, on=["_slice", *group], how="left")
    return joined.withColumn(
        out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out))
    ).drop("_slice", "_first", "_carry")


def rank_within(
    df: DataFrame,
    group: list[str],
    order: list[str],
    out: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: 0-based position of each row within its group by ``order``.

    Equivalent to ``row_number() - 1`` over ``partition by group order by
    order``, computed without sending a whole group to one task: rows are
    range partitioned on (group, order), numbered inside each slice, and
    shifted by the row counts of the earlier slices of the same group.
    ``order`` must make rows unique within a group.
    """
    sliced = _slices(df, [*group, *order], partitions)
    local = Window.partitionBy("_slice", *group).orderBy(*order)
    numbered = sliced.withColumn("_local", F.row_number().over(local) - 1)
    sizes = sliced.groupBy("_slice", *group).agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", *group, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = numbered.join(offsets, on=["_slice", *group], how="left")
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_slice", "_local", "_offset"
    )
