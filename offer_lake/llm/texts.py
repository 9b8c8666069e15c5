"""Helpers shared by the text operators.

Texts reach Python as UTF-8 bytes: ``bytes.split()`` cuts exactly at the six
ASCII white-space characters, and most work is then done once per distinct
word and looked up for every other occurrence.
"""

from __future__ import annotations

import ctypes
import gc
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct words a Python worker remembers before it starts afresh.
MEMO_WORDS = 300_000
#: Bytes of text whose words are held at once.
SLICE_BYTES = 4 << 20


class WordMemo(dict):
    """Values of words, each computed when the word is first met."""

    def __init__(self, value: Callable[[bytes], object] | Callable[[str], object]):
        super().__init__()
        self.value = value
        self.before: dict = {}

    def __missing__(self, word: bytes | str):
        found = self.before.get(word)
        if found is None:
            found = self.value(word)
        self[word] = found
        return found

    def trim(self) -> None:
        """Once many words are held, forget those not met since the last time."""
        if len(self) > MEMO_WORDS // 2:
            self.before = dict(self)
            self.clear()


#: What a worker keeps: key, object and the stage that last used it.
_kept: dict[str, tuple[str, object, int | None]] = {}


def _drop_earlier(stage: int | None) -> None:
    """Drop what only earlier stages used."""
    earlier = [kind for kind, kept in _kept.items() if kept[2] != stage]
    if not earlier:
        return
    for kind in earlier:
        del _kept[kind]
    _return_memory()


def _return_memory() -> None:
    """Give freed memory back to the system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it, and only glibc holds on to freed memory
    if trim is not None:
        trim(0)


def _current_stage() -> int | None:
    task = TaskContext.get()
    return task.stageId() if task else None


def kept_in_worker(kind: str, key: str, make: Callable[[], object]):
    """One object of a kind per Python worker, reused by its later tasks.

    A different ``key`` (another model, another file) replaces it, and before
    anything is made, objects go that only earlier stages used.
    """
    stage = _current_stage()
    if kind not in _kept or _kept[kind][0] != key:
        _kept.pop(kind, None)
        _drop_earlier(stage)
        _kept[kind] = (key, make(), stage)
        _return_memory()  # making a model takes far more than keeping it
    _kept[kind] = (*_kept[kind][:2], stage)
    return _kept[kind][1]


def as_bytes(column: str | Column = "text") -> Column:
    """The text as UTF-8 bytes; null becomes empty."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text, F.lit("")).cast("binary")


def text_version() -> Column:
    """Hash that tells texts under one doc_id apart; null and empty are alike."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def drawn_by_hash(share: float, *key: str | Column) -> Column:
    """True for about ``share`` of all keys, the same ones every time, however small the share."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) < F.lit(int(min(share, 1.0) * 2**53))


def slices(texts: pd.Series) -> Iterator[list[bytes]]:
    """The texts in order, in lists of a few megabytes."""
    _drop_earlier(_current_stage())
    part: list[bytes] = []
    held = 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= SLICE_BYTES:
            yield part
            part, held = [], 0
    if part:
        yield part


def repeated_window_words(words: list[bytes], width: int = 5) -> int:
    """Words inside any window of ``width`` words that the list holds twice or more."""
    n = len(words)
    if n <= width:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    count = n - width + 1
    windows = codes[:count].copy()
    for k in range(1, width):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += codes[k:k + count]
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    twice = np.zeros(count, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for k in range(width):
        covered[k:k + count] |= twice
    return int(covered.sum())


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, the same ones every time.

    Documents are drawn by a hash of their id.  A document labelled more
    than once takes its largest label, and one of several texts under an id
    stands for it; rows without id or label are skipped.
    """
    drawn = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return (
        documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
        .groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")
    )


def hash_in_order(parts: DataFrame) -> DataFrame:
    """(key, sha256, parts): digest of the texts ``part`` of each binary ``key``, joined by commas in order of ``place``, and their number.

    The rows of a key pass through one after another, so their number is not bound by memory.
    """
    names = ["key", "sha256", "parts"]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = state = None
        count = 0
        for batch in batches:
            done = []
            for at, part in zip(batch["key"], batch["part"]):
                if state is not None and at == key:
                    state.update(b"," + part)
                    count += 1
                    continue
                if state is not None:
                    done.append((key, state.hexdigest(), count))
                key, state, count = at, hashlib.sha256(part), 1
            yield pd.DataFrame(done, columns=names)
        if state is not None:
            yield pd.DataFrame([(key, state.hexdigest(), count)], columns=names)

    dealt = parts.select("key", "place", F.col("part").cast("binary").alias("part")).repartition("key")
    return dealt.sortWithinPartitions("key", "place").select("key", "part").mapInPandas(stream, "key binary, sha256 string, parts long")
