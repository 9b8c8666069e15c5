"""Removing passages that an earlier document already holds.

A passage is a run of lines with enough words, in which a single line may be
blank or edited.  Every shared passage is covered by its shortest sufficient
runs, from each line forwards and backwards.  So it is enough to find for each
such run the first document that holds it, whatever other documents hold its
single lines; the work grows with the text and not with the pairs of documents
that share something.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructType

from offer_lake import session
from offer_lake.llm.texts import as_bytes, slices, text_version

#: Words a passage needs at least to be deleted.
BLOCK_WORDS = 10


def shortest_runs(words: list[int], block_words: int = BLOCK_WORDS) -> Iterator[tuple[int, int]]:
    """First and last line of the runs with ``block_words`` words that would lack some without an end line.

    ``words`` has the words of each line.  One line without words may stand
    between the lines of a run.  From each line starts the shortest run that
    suffices, and at each line ends the shortest one up to there.
    """
    filled: list[int] = []
    before = [0]  # words before each filled line
    left = -1  # the last filled line from which the words up to here suffice
    for line, count in enumerate(words):
        if not count:
            continue
        if filled and line - filled[-1] > 2:
            filled, before, left = [], [0], -1
        filled.append(line)
        before.append(before[-1] + count)
        reached = left
        while reached + 1 < len(filled) and before[-1] - before[reached + 1] >= block_words:
            reached += 1
            yield filled[reached], line
        if reached == left >= 0:
            yield filled[left], line
        left = reached


def runs_around_edits(words: list[int], block_words: int = BLOCK_WORDS) -> Iterator[tuple[int, int, int]]:
    """(first line, last line, line left out) of the shortest runs that suffice without one inner line."""
    for edit in range(1, len(words) - 1):
        near = words[edit - 1], words[edit + 1]
        if not words[edit] or not min(near) or min(near) >= block_words:
            continue
        low = high = edit
        while low > max(0, edit - 2 * block_words) and sum(words[low:edit]) < block_words:
            low -= 1
        while high < min(len(words) - 1, edit + 2 * block_words) and sum(words[edit + 1:high + 1]) < block_words:
            high += 1
        for start, end in shortest_runs([*words[low:edit], 0, *words[edit + 1:high + 1]], block_words):
            if low + start < edit < low + end:
                yield low + start, low + end, edit


def remove_repeated_lines(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``documents`` without the passages an earlier document holds.

    ``text`` loses the deleted lines; ``removed_lines`` counts them.  Earlier
    means a smaller doc_id (null comes last), then a smaller hash of the text.
    Lines compare without their outer white space, blank and edited lines are
    not deleted, and repeats within one document stay.  Rows equal in both id and
    text count as one document and are treated alike.  A null text stays null.
    """
    session.ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.drop("removed_lines", "_version", "_removed", "_left")
    versioned = documents.withColumn("_version", text_version())
    holder = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("_version").alias("version"))
    texts = versioned.select(holder.alias("holder"), as_bytes().alias("content"))

    def code(lines: list[bytes]) -> bytes:
        return hashlib.blake2b(b"\n".join(lines), digest_size=16).digest()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column("content").to_pylist()):
                found = []
                for row, text in enumerate(part, at):
                    lines = [line.strip() for line in text.split(b"\n")]
                    words = [len(line.split()) for line in lines]
                    for start, end in shortest_runs(words, block_words):
                        found.append((row, code(lines[start:end + 1]), start, end, -1))
                    for start, end, edit in runs_around_edits(words, block_words):
                        found.append((row, code([*lines[start:edit], b"", *lines[edit + 1:end + 1]]), start, end, edit))
                at += len(part)
                if found:
                    rows, codes, *places = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("holder").take(pa.array(rows)), pa.array(codes, pa.binary()), *(pa.array(p, pa.int32()) for p in places)],
                        ["holder", "code", "start", "end", "edit"],
                    )

    schema = StructType([texts.schema["holder"]]).add("code", BinaryType())
    for place in ("start", "end", "edit"):
        schema = schema.add(place, IntegerType())
    runs = texts.mapInArrow(cut, schema)
    first = (
        runs.groupBy("code").agg(F.min("holder").alias("first"), F.max("holder").alias("last"))
        .where("last <> first").select("code", "first").checkpoint()
    )

    @F.pandas_udf("array<boolean>")
    def cover(starts: pd.Series, ends: pd.Series, edits: pd.Series) -> pd.Series:
        out = []
        for start, end, edit in zip(starts, ends, edits):
            size = max(end) + 1
            runs = np.cumsum(np.bincount(start, minlength=size) - np.bincount(end + 1)[:-1])
            out.append(runs > np.bincount(edit[edit >= 0], minlength=size))
        return pd.Series(out, dtype=object)

    removed = (
        runs.join(first, "code").where("holder <> first")
        .groupBy("holder").agg(*(F.collect_list(place).alias(place) for place in ("start", "end", "edit")))
        .select(F.col("holder.doc_id").alias("_doc_id"), F.col("holder.version").alias("_version"), cover("start", "end", "edit").alias("_removed"))
    )
    same = versioned["doc_id"].eqNullSafe(removed["_doc_id"]) & (versioned["_version"] == removed["_version"])
    joined = versioned.join(removed.hint("shuffle_hash"), same, "left").drop("_doc_id", "_version")
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line, i: ~F.coalesce(F.get("_removed", i), F.lit(False)) | ~line.rlike(r"\S"))
    cleaned = joined.withColumn("_left", F.when(F.col("_removed").isNotNull(), left))
    return (
        cleaned.withColumn("removed_lines", F.coalesce(F.size(lines) - F.size("_left"), F.lit(0)))
        .withColumn("text", F.when(F.col("_left").isNull(), F.col("text")).otherwise(F.array_join("_left", "\n")))
        .drop("_removed", "_left")
    )
