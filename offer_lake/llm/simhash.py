"""SimHash fingerprints and near-duplicate groups within a bit distance.

Fingerprints that differ in at most four of 64 bits leave at least two of six
bit ranges untouched.  So every fingerprint joins one shard for each pair of
ranges, keyed by its bits there, and each shard is searched with a BK-tree:
children hang under the integer distance to their parent, and a search only
follows the edges within the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.llm.texts import as_bytes, text_version
from offer_lake.operators.components import connected_components

#: Bits that linked fingerprints differ in at most.
RADIUS = 4
#: Words in a shingle.
SHINGLE_WORDS = 4
#: Bit ranges beyond the radius that must agree; more keep shards small on larger corpora.
AGREEING_RANGES = 2
#: Fingerprints of one shard searched in one tree; larger shards are cut into pairs of blocks.
BLOCK_SIZE = 1_000
#: Subtrees of so few fingerprints are compared directly.
LEAF_SIZE = 32


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text, ASCII letters folded to lower case.

    A bit is set if it is set in more than half of the shingle hashes
    (XXH64, seed 42).  Fewer words than a shingle make one shingle; no word
    gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashed = xxhash.xxh64_digest
    digests = [hashed(joined[a:b], 42) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:].tolist())]
    bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 8), axis=1)
    counts = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(digests)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with ``fingerprint`` as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return documents.drop("fingerprint").withColumn("fingerprint", compute(as_bytes()))


class BkTree:
    """A BK-tree over distinct fingerprints, searched for many at once."""

    def __init__(self, items: np.ndarray, places: np.ndarray):
        self.items, self.places = items, places
        self.children: dict[int, BkTree] = {}
        if len(items) > LEAF_SIZE:
            distance = np.bitwise_count(items[1:] ^ items[0])
            self.children = {int(d): BkTree(items[1:][distance == d], places[1:][distance == d]) for d in np.unique(distance)}

    def search(self, wanted: np.ndarray, rows: np.ndarray, radius: int, found: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Append (place in the tree, row of ``wanted``) for everything within ``radius``."""
        if not len(wanted):
            return
        if not self.children:
            near = np.bitwise_count(self.items[:, None] ^ wanted[None, :]) <= radius
            own, other = np.nonzero(near)
            found.append((self.places[own], rows[other]))
            return
        distance = np.bitwise_count(wanted ^ self.items[0]).astype(int)
        near = distance <= radius
        found.append((np.full(near.sum(), self.places[0]), rows[near]))
        for edge, child in self.children.items():
            follow = np.abs(distance - edge) <= radius
            child.search(wanted[follow], rows[follow], radius, found)


def linked_in_shard(items: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect every group of a shard; one link for each member but the first."""
    if len(items) <= 8:
        values = items.tolist()
        whole = (1 << 64) - 1
        return [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) & whole).bit_count() <= radius]
    unsigned = items.view(np.uint64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    BkTree(unsigned, np.arange(len(items))).search(unsigned, np.arange(len(items)), radius, found)
    a, b = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    group = np.arange(len(items))
    while True:
        lower = group.copy()
        np.minimum.at(lower, a, group[b])
        np.minimum.at(lower, group[a], lower[a])
        lower = lower[lower]
        if (lower == group).all():
            return [(int(items[i]), int(items[g])) for i, g in enumerate(group) if i != g]
        group = lower


def near_links(distinct: DataFrame, radius: int = RADIUS, agreeing: int = AGREEING_RANGES) -> DataFrame:
    """(a, b) links between distinct fingerprints; they connect exactly what lies within ``radius`` bits.

    ``distinct`` has each ``fingerprint`` once.  No pair within the radius is
    left out; pairs that others already connect need not be listed.
    """
    ranges = radius + agreeing
    cuts = [64 * i // ranges for i in range(ranges + 1)]
    masks = [
        sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in chosen) for chosen in combinations(range(ranges), agreeing)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("ranges"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)
    ])).alias("shard"))
    session.ensure_checkpoint_dir(distinct.sparkSession)
    sizes = (
        keyed.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
        .select("shard", F.ceil(F.col("n") / BLOCK_SIZE).cast("int").alias("blocks")).checkpoint()
    )
    # A shard of several blocks is searched block pair by block pair, so no task holds it whole.
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    )
    members = keyed.join(sizes, "shard").withColumn("block", block).select(
        "shard", "fingerprint", "block", F.explode(others).alias("other")
    )
    shards = members.groupBy("shard", F.least("block", "other"), F.greatest("block", "other")).agg(
        F.collect_list("fingerprint").alias("members")
    ).where(F.size("members") > 1)

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def search(shards: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in linked_in_shard(np.asarray(m, np.int64), radius)] for m in shards])

    return shards.select(F.explode(search("members")).alias("link")).select("link.*")


def simhash_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id, group, version) of every document.

    ``component_id`` is the smallest doc_id that links of at most ``radius``
    differing bits can reach.  Null, empty and blank texts share fingerprint
    zero, which links like any other; a null doc_id never names a group
    unless the group has no other.  ``group`` is the smallest fingerprint of
    the group, which also tells groups apart whose ids are null or used
    twice; ``version`` is a hash of the text.
    """
    session.ensure_checkpoint_dir(documents.sparkSession)
    versioned = documents.select("doc_id", "text", text_version().alias("version"))
    marked = fingerprints(versioned, shingle_words).select("doc_id", "fingerprint", "version").checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = connected_components(near_links(distinct, radius))
    joined = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = joined.groupBy("component").agg(F.min("first").alias("smallest"))
    renamed = joined.join(smallest, "component").select("fingerprint", "component", "smallest")
    named = distinct.join(renamed, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id"), F.coalesce("component", "fingerprint").alias("group")
    ).checkpoint()
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "group", "version")


def first_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``documents`` with one row left of every near-duplicate group.

    The smallest doc_id stays (null comes last), then the smallest hash of
    the text.
    """
    groups = simhash_groups(documents, shingle_words, radius)
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("version").alias("version"))
    first = groups.groupBy("group").agg(F.min(order).alias("first")).select("first.id", "first.version")

    def key(doc_id: str, version: Column | str) -> Column:
        return F.concat_ws(" ", F.coalesce(F.col(doc_id).cast("string"), F.lit("")), version)

    # One text column for both steps, so that texts are shuffled and sorted once.
    name = next(n for n in ("row_key", *(f"row_key_{i}" for i in range(len(documents.columns)))) if n not in documents.columns)
    keyed = documents.withColumn(name, key("doc_id", text_version()))
    chosen = first.select(key("id", "version").alias(name)).hint("merge")
    number = f"{name}_number"
    ranked = keyed.join(chosen, name, "left_semi").withColumn(number, F.row_number().over(Window.partitionBy(name).orderBy(name)))
    return ranked.where(F.col(number) == 1).drop(name, number)
