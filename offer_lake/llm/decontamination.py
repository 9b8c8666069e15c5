"""Finding benchmark text in documents by winnowing.

Of the hashes of all runs of ``GRAM`` words, the smallest in every window of
neighbouring runs is kept as a fingerprint.  Two texts that share ``SPAN``
words in a row therefore share a fingerprint, whatever surrounds the words.
Documents are scanned once, against a small table of the benchmark's
fingerprints; each match is extended to the spans around it, and these are
joined with the benchmark's spans word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.llm.count_min import count_hashes
from offer_lake.llm.texts import WordMemo, as_bytes, hash_in_order, kept_in_worker, slices

#: Shared words in a row that count as a leak; an item with fewer leaks as a whole.
SPAN = 10
#: Words of a fingerprint.
GRAM = 5

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a text: letters and digits, A-Z in lower case, and everything beyond ASCII."""
    return text.translate(_LETTERS).split()


def run_hashes(words: list[bytes], lengths: set[int]) -> dict[int, np.ndarray]:
    """Hashes of all runs of words of the given lengths, by length and first word."""
    memo = kept_in_worker("word hashes", "xxh64", lambda: WordMemo(xxhash.xxh64_intdigest))
    codes = np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))
    memo.trim()
    found = {}
    runs = np.zeros(len(words) + 1, np.uint64)
    for length in range(1, max(lengths) + 1):
        if length > len(words):
            break
        runs = runs[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[length - 1:]
        if length in lengths:
            found[length] = runs ^ runs >> np.uint64(29)
    return found


def winnow(hashes: np.ndarray, window: int = SPAN - GRAM + 1) -> np.ndarray:
    """Places of the smallest hash in every window, the last one of equals."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    backwards = np.lib.stride_tricks.sliding_window_view(hashes[::-1], window)
    return np.unique(len(hashes) - 1 - np.arange(len(backwards)) - backwards.argmin(axis=1))


def benchmark_spans(benchmark: DataFrame) -> DataFrame:
    """(item_id, spans, prints, length): the spans of each item with words, its fingerprints and the words of a span."""
    @F.pandas_udf("spans array<binary>, prints binary, length int")
    def cut(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            length = min(SPAN, len(words))
            spans = [b" ".join(words[i:i + length]) for i in range(len(words) - length + 1)] if words else []
            prints = np.zeros(0, np.uint64)
            if length == SPAN:
                grams = run_hashes(words, {GRAM})[GRAM]
                prints = grams[winnow(grams)]
            elif words:
                prints = run_hashes(words, {length})[length]
            rows.append((list(dict.fromkeys(spans)), prints.tobytes(), length))
        return pd.DataFrame(rows, columns=["spans", "prints", "length"])

    return benchmark.select("item_id", cut(as_bytes()).alias("cut")).select("item_id", "cut.*").where("length > 0")


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which words of ``documents`` (doc_id, text) also stand in ``benchmark`` (item_id, text).

    The first DataFrame has a row for every document: ``n_words``; ``spans``,
    the stretches of words found in items, as structs of the first word and
    the word after the last; ``n_hit``, the words in them; and ``item_set``,
    null without any.  The second one lists the items of each set (item_set,
    item_id), so that documents with the same items share one list.

    A null text has no words.  Repeated rows and ids count as documents of
    their own; repeated items count once, and an item without id marks words
    but is not listed.  Without benchmark items no word is marked.
    """
    spark = documents.sparkSession
    session.ensure_checkpoint_dir(spark)
    items = benchmark_spans(benchmark).checkpoint()
    sizes = items.agg(F.sum(F.length("prints") / 8).cast("long").alias("prints"), F.collect_set("length").alias("lengths")).first()
    known = spark.sparkContext.broadcast(count_hashes(items.select(F.col("prints").alias("hashes")), sizes.prints or 0))
    shorter = {length for length in sizes.lengths if length < SPAN}
    lengths = shorter | {GRAM} if SPAN in sizes.lengths else shorter

    def starts(words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(length, first word) of the spans that may stand in an item."""
        for length, hashes in run_hashes(words, lengths).items() if lengths and words else ():
            if length in shorter:
                yield from ((length, i) for i in np.flatnonzero(known.value.estimate(hashes)).tolist())
            if length == GRAM and SPAN in sizes.lengths:
                places = winnow(hashes)
                matched = places[known.value.estimate(hashes[places]) > 0]
                around = np.unique(matched[:, None] - np.arange(SPAN - GRAM + 1))
                yield from ((SPAN, i) for i in around[(around >= 0) & (around <= len(words) - SPAN)].tolist())

    @F.pandas_udf("n_words long, spans array<binary>, firsts array<array<int>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for part in slices(texts):
            for text in part:
                words = words_of(text)
                found: dict[bytes, list[int]] = {}
                for length, first in starts(words):
                    found.setdefault(b" ".join(words[first:first + length]), []).append(first)
                rows.append((len(words), list(found), list(found.values())))
        return pd.DataFrame(rows, columns=["n_words", "spans", "firsts"])

    scanned = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), scan(as_bytes()).alias("s")).select("doc_id", "row", "s.*").checkpoint()

    # Spans that stand in the same items share a group, named by a hash of these items.
    listed = items.select("item_id", "length", F.explode("spans").alias("span")).distinct()
    group = F.concat_ws(" ", *(F.bit_xor(F.xxhash64(F.lit(lane), "item_id")) for lane in (1, 2)), F.count("*"))
    spans = listed.groupBy("span", "length").agg(group.alias("group")).checkpoint()
    members = spans.join(listed.where("item_id is not null"), ["span", "length"]).select("group", "item_id").distinct()

    matches = scanned.where(F.size("spans") > 0).select("row", F.explode(F.arrays_zip("spans", "firsts")).alias("s")).select("row", F.col("s.spans").alias("span"), F.col("s.firsts").alias("firsts"))
    each = F.transform("firsts", lambda first: F.struct(first.alias("start"), (first + F.col("length")).cast("int").alias("end")))
    gathered = matches.join(spans, "span").groupBy("row").agg(
        F.array_sort(F.flatten(F.collect_list(each))).alias("found"), F.array_sort(F.collect_set("group")).alias("groups"),
    )
    merged = F.pandas_udf(merge_spans, "array<struct<start:int,end:int>>")
    hits = gathered.select("row", "groups", F.sha2(F.array_join("groups", ","), 256).alias("item_set"), merged("found").alias("found")).checkpoint()
    item_sets = (
        hits.select("item_set", F.explode("groups").alias("group")).distinct()
        .join(members, "group").select("item_set", "item_id").distinct()
    )
    marked = scanned.select("doc_id", "row", "n_words").join(hits.drop("groups"), "row", "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return marked.withColumn("spans", F.coalesce("found", none)).select("doc_id", "n_words", "spans", n_hit.alias("n_hit"), "item_set"), item_sets


def merge_spans(found: pd.Series) -> pd.Series:
    """Sorted spans with overlapping and touching ones united."""
    merged = []
    for spans in found:
        united: list[dict] = []
        for span in spans:
            if united and span["start"] <= united[-1]["end"]:
                united[-1]["end"] = max(united[-1]["end"], span["end"])
            else:
                united.append(dict(span))
        merged.append(united)
    return pd.Series(merged, dtype=object)


def join_items(item_sets: DataFrame) -> DataFrame:
    """(item_set, n_items, items_sha256): the size of each set and a digest of its ids, sorted as strings."""
    ids = item_sets.select(F.col("item_set").cast("binary").alias("key"), F.col("item_id").cast("string").alias("place"))
    hashed = hash_in_order(ids.withColumn("part", F.col("place")))
    return hashed.select(F.col("key").cast("string").alias("item_set"), F.col("parts").alias("n_items"), F.col("sha256").alias("items_sha256"))
