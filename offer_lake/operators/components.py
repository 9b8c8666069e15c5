"""Connected components of a link graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offer_lake import session


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component): the smallest node each linked node can reach.

    ``links`` holds undirected links between the values of two columns of
    one ordered type; nulls and links of a node to itself say nothing and
    are skipped, repeated links count once.  Nodes without a link do not
    appear.

    Every round lowers a node's label to the smallest label among its
    neighbours, hands that label to the node's current representative too,
    and then jumps to the representative's own label.  Jumping halves the
    distance left, so a chain of n links settles in about log(n) rounds;
    the loop ends only when a round changes nothing.  Labels are cut from
    their lineage with ``checkpoint()``, so a lost executor never replays
    earlier rounds.
    """
    session.ensure_checkpoint_dir(links.sparkSession)
    one_way = links.select(F.col(left).alias("node"), F.col(right).alias("other")).where("node <> other")
    both = one_way.union(one_way.select("other", "node")).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")).checkpoint()
    while True:
        seen = (
            both.join(labels.select(F.col("node").alias("other"), "label"), "other")
            .groupBy("node").agg(F.min("label").alias("low"))
        )
        offers = labels.join(seen, "node").select(
            F.explode(F.array(
                F.struct(F.col("node"), F.least("label", "low").alias("label")),
                F.struct(F.col("label").alias("node"), F.least("label", "low").alias("label")),
            )).alias("o")
        ).select("o.*")
        lowered = offers.groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        jumped = (
            lowered.join(lowered.select(F.col("node").alias("label"), F.col("label").alias("next")), "label")
            .select("node", F.col("next").alias("label")).checkpoint()
        )
        moved = jumped.join(labels.withColumnRenamed("label", "before"), "node").where("label <> before")
        settled = moved.isEmpty()
        labels = jumped
        if settled:
            return labels.withColumnRenamed("label", "component")
