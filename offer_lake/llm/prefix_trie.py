"""The trie of conversation prefixes: which conversations begin alike, and how far.

Every prefix of every conversation gets a digest.  A count-min sketch of all
digests then tells most prefixes apart without a shuffle: an estimate of one
proves that a single conversation begins that way, and so does everything
after it.  These tails are written down where they are.  Only prefixes that
may be shared are grouped, exactly, by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.llm.count_min import count_hashes
from offer_lake.llm.texts import hash_in_order

#: Bytes of a prefix digest.
DIGEST = 16
#: Conversation ids that are joined before the ids of a node are hashed in order.
ID_SLICE = 4096


def gather_turns(turns: DataFrame, *facts: str) -> DataFrame:
    """(conv_id, turns): the turns of each conversation in order, as structs of role and text.

    ``facts`` are columns with one value for each conversation, which are kept.

    Turns follow their number, null first, and for equal numbers role and
    text.  A null role or text becomes empty; rows without conv_id belong to
    no conversation and are left out.
    """
    turn = F.struct("turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    ordered = turns.where("conv_id is not null").groupBy(*facts, "conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def prefix_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, member, path, words): digests of all prefixes of a conversation, one after another, and the words of each last turn."""
    as_binary = F.transform("turns", lambda t: F.struct(*(F.coalesce(t[n], F.lit("")).cast("binary").alias(n) for n in ("role", "text"))))
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.monotonically_increasing_id().alias("member"),
        F.coalesce(as_binary, F.array().cast("array<struct<role:binary,text:binary>>")).alias("turns"),
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column("turns")
            ends = turns.offsets.to_pylist()
            roles, texts = (turns.values.field(name) for name in ("role", "text"))
            paths, words = [], []
            for start, end in zip(ends, ends[1:]):
                prefix, path, counts = b"", [], []
                for role, text in zip(roles[start:end].to_pylist(), texts[start:end].to_pylist()):
                    prefix = hashlib.blake2b(prefix + len(role).to_bytes(8) + role + text, digest_size=DIGEST).digest()
                    path.append(prefix)
                    counts.append(len(text.split()))
                paths.append(b"".join(path))
                words.append(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("member"), pa.array(paths, pa.binary()), pa.array(words, pa.list_(pa.int64()))],
                ["conv_id", "member", "path", "words"],
            )

    return rows.mapInArrow(digest, "conv_id long, member long, path binary, words array<long>")


def _prefix(depth: Column) -> Column:
    """Digest of the first ``depth`` turns; that of none is empty."""
    return F.substr("path", (depth - 1) * DIGEST + 1, F.when(depth > 0, DIGEST).otherwise(0))


def screen(paths: DataFrame) -> DataFrame:
    """Adds ``shared``: the number of turns up to which others may begin like this conversation."""
    spark = paths.sparkSession
    expected = paths.agg(F.sum(F.size("words"))).first()[0] or 0

    def halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests = np.frombuffer(b"".join(batch["path"]), "<u8")
            yield pd.DataFrame({"hashes": [digests[::DIGEST // 8].tobytes()]})

    sketch = spark.sparkContext.broadcast(count_hashes(paths.select("path").mapInPandas(halves, "hashes binary"), expected))

    @F.pandas_udf("int")
    def possibly_shared(path: pd.Series) -> pd.Series:
        alone = sketch.value.estimate(np.frombuffer(b"".join(path), "<u8")[::DIGEST // 8]) == 1
        ends = np.cumsum([0, *(len(p) // DIGEST for p in path)])
        firsts = np.append(np.flatnonzero(alone), len(alone))
        return pd.Series(np.minimum(firsts[np.searchsorted(firsts, ends[:-1])], ends[1:]) - ends[:-1])

    return paths.withColumn("shared", possibly_shared("path"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of ``conversations`` (conv_id, turns), the empty one included.

    ``conv_id`` is the smallest conversation that begins so and
    ``parent_conv_id`` the smallest of the prefix one turn shorter;
    ``n_convs`` counts the conversations, ``n_children`` the prefixes one turn
    longer, ``n_leaves`` the ends below that nothing continues.
    ``saved_tokens`` are the words that a cache of prefixes saves here and
    below: those of each last turn for all conversations but one.
    ``ends_sha256`` identifies the conversations that end here.

    Null turns, roles and texts are empty.  Every row is a conversation, also
    one whose id is repeated or null; null comes last and is not among the
    ends.  No conversations give no rows; other columns are not read.
    """
    session.ensure_checkpoint_dir(conversations.sparkSession)
    paths = screen(prefix_paths(conversations).checkpoint()).withColumn("turns", F.size("words")).checkpoint()
    tail = F.col("turns") > F.col("shared")

    def steps(rows: DataFrame, *keep: str) -> DataFrame:
        """A row for each prefix that may be shared, with its ``parent``."""
        each = F.transform(F.sequence(F.lit(0), "shared"), lambda d: F.struct(
            d.alias("depth"), _prefix(d).alias("prefix"), F.when(d > 0, _prefix(d - 1)).alias("parent"),
            F.when(d > 0, F.get("words", d - 1)).otherwise(0).alias("last_words"),
        ))
        return rows.select(*keep, F.inline(each))

    last_id = F.coalesce("conv_id", F.lit(2**63 - 1))
    nodes = (
        steps(paths, "conv_id", "member", "turns", "shared").groupBy("prefix", "parent", "depth", "last_words").agg(
            F.min("conv_id").alias("conv_id"), F.min_by("member", last_id).alias("member"), F.count("*").alias("n_convs"),
            F.count_if(F.col("turns") == F.col("depth")).alias("n_ends"),
            F.count_if(tail).alias("tails"), F.count_if(tail & (F.col("depth") == F.col("shared"))).alias("tail_children"),
        ).checkpoint()
    )

    # What a node adds to all nodes above it travels along the path of one member.
    own = nodes.select(
        "member", "depth", F.lit(None).cast("binary").alias("prefix"),
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("last_words")).alias("saved"),
    )
    walked = steps(paths.join(nodes.select("member").distinct(), "member", "left_semi"), "member")
    zero = F.lit(0).cast("long")
    below = Window.partitionBy("member").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = own.unionByName(walked.select("member", "depth", "prefix", zero.alias("leaves"), zero.alias("saved"))).select(
        "prefix", F.sum("leaves").over(below).alias("leaves"), F.sum("saved").over(below).alias("saved"), zero.alias("children"),
    ).where("prefix is not null")
    children = nodes.where("parent is not null").select(F.col("parent").alias("prefix"), zero.alias("leaves"), zero.alias("saved"), F.lit(1).cast("long").alias("children"))
    totals = sums.unionByName(children).groupBy("prefix").agg(*(F.sum(name).alias(name) for name in ("leaves", "saved", "children")))

    ends = paths.where(~tail & F.col("conv_id").isNotNull()).select(
        _prefix(F.col("turns")).alias("key"), F.floor(F.col("conv_id") / ID_SLICE).alias("place"), "conv_id",
    ).groupBy("key", "place").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("part"))
    first = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    shared = (
        nodes.join(totals, "prefix").join(first, "parent", "left")
        .join(hash_in_order(ends).select(F.col("key").alias("prefix"), "sha256"), "prefix", "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", (F.col("children") + F.col("tail_children")).alias("n_children"),
            (F.col("leaves") + F.col("tails")).alias("n_leaves"), F.col("saved").alias("saved_tokens"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )

    alone = paths.where(tail).select("conv_id", "turns", "shared", _prefix(F.col("shared")).alias("parent")).join(first, "parent")
    ended = F.col("depth") == F.col("turns")
    tails = alone.select("*", F.explode(F.sequence(F.col("shared") + 1, "turns")).alias("depth")).select(
        "conv_id", "depth", F.when(F.col("depth") == F.col("shared") + 1, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"), (~ended).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        zero.alias("saved_tokens"), F.sha2(F.when(ended & F.col("conv_id").isNotNull(), F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"),
    )
    return shared.unionByName(tails).withColumn("depth", F.col("depth").cast("long"))
