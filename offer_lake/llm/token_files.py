"""Token ids in binary files with random access to every token.

Ids are stored as directly addressable codes: the lowest byte of every id
forms the first level, the next byte of the ids that need one forms the
second, and so on.  A bitmap beside each level says which entries go on, and a
rank directory counts the set bits before every block, so the rest of any id
is found by one short count instead of by decoding a block.

File layout (little-endian): magic, number of documents, tokens and levels
(four 64-bit integers); per document its id (0 if null), whether it has one,
and the end of its ids; then for each level its bytes and, but for the last,
the bitmap and the directory.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.llm.texts import as_bytes, kept_in_worker
from offer_lake.llm.word_bpe import WordBpe, default_tokenizer

MAGIC = 0x31434144
#: A file is closed once it holds so many tokens.
FILE_TOKENS = 16_000_000
#: Bytes of bitmap between two entries of a rank directory.
BLOCK = 64


def pack_ids(doc_ids: list[int | None], ends: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of one file; ``ends`` has the end of each document within ``ids``."""
    levels, rest = [], ids.astype("<u4")
    while True:
        more = rest > 0xFF
        low = (rest & 0xFF).astype(np.uint8)
        rest = rest[more] >> 8
        if not len(rest):
            levels.append([low])
            break
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % BLOCK))
        counts = np.bitwise_count(bitmap).reshape(-1, BLOCK).sum(axis=1, dtype=np.int64)
        levels.append([low, bitmap, np.cumsum(counts) - counts])
    head = np.array([MAGIC, len(doc_ids), len(ids), len(levels)], np.int64)
    keys = np.array([d or 0 for d in doc_ids], np.int64)
    named = np.array([d is not None for d in doc_ids], np.uint8)
    parts = [head, keys, named, ends.astype(np.int64), *(part for level in levels for part in level)]
    return b"".join(part.tobytes() for part in parts)


class TokenFile:
    """One packed file; ``block`` may be its bytes or a memory map."""

    def __init__(self, block):
        view = memoryview(block)
        magic, documents, self.n_tokens, levels = np.frombuffer(view[:32], np.int64).tolist()
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = 32

        def take(count: int, kind: type) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(view, kind, count, at)
            at += part.nbytes
            return part

        keys, named = take(documents, np.int64), take(documents, np.uint8)
        self.doc_ids = [key if has else None for key, has in zip(keys.tolist(), named.tolist())]
        self.ends = take(documents, np.int64)
        self.levels = []
        size = self.n_tokens
        for level in range(levels):
            low = take(size, np.uint8)
            if level == levels - 1:
                self.levels.append((low, None, None))
                break
            width = -(-size // 8)
            bitmap = take(width + -width % BLOCK, np.uint8)
            before = take(len(bitmap) // BLOCK, np.int64)
            self.levels.append((low, bitmap, before))
            size = int(before[-1]) + int(np.bitwise_count(bitmap[-BLOCK:]).sum())

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, without reading any others."""
        out = np.zeros(stop - start, np.uint32)
        place = np.arange(stop - start)
        for depth, (low, bitmap, before) in enumerate(self.levels):
            out[place] |= low[start:stop].astype(np.uint32) << np.uint32(8 * depth)
            if bitmap is None or start == stop:
                break
            first = start // 8
            more = np.unpackbits(bitmap[first:-(-stop // 8)], bitorder="little")[start - 8 * first:stop - 8 * first].view(bool)
            block = first // BLOCK
            rank = int(before[block]) + int(np.bitwise_count(bitmap[block * BLOCK:first]).sum())
            rank += int(bitmap[first] & ((1 << start % 8) - 1)).bit_count()
            place, start, stop = place[more], rank, rank + int(more.sum())
        return out


def _open(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def write_token_files(documents: DataFrame, folder: str, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Encode whole texts and write their ids to ``folder`` in ascending order of doc_id.

    ``end_id`` closes every document; a null or empty text has only that.
    Documents without an id come first, documents that share one stand in the
    order of their texts.  Returns the files in order: ``file``, ``place``,
    ``n_documents``, ``n_tokens`` and ``start``, the tokens of all files before
    it.  A task that runs again writes the same files once more, each under a
    temporary name first.
    """
    folder = session.qualified(documents.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer or default_tokenizer()
        bpe = kept_in_worker("bpe", path, lambda: WordBpe(path))
        store, base = _open(folder)
        task, number = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            nonlocal number, held
            name = f"tokens-{task:06d}-{number:04d}.dac"
            ends = np.cumsum(np.concatenate(sizes))
            with store.open_output_stream(part := f"{base}/.{name}.{uuid.uuid4().hex}") as out:
                out.write(pack_ids(doc_ids, ends, np.concatenate(parts)))
            store.move(part, f"{base}/{name}")
            row = pa.RecordBatch.from_pylist([{"file": name, "place": task << 32 | number, "n_documents": len(ends), "n_tokens": int(ends[-1])}])
            doc_ids.clear()
            parts.clear()
            sizes.clear()
            number, held = number + 1, 0
            return row

        for batch in batches:
            ids, ends = bpe.encode_texts(batch.column(1))
            doc_ids.extend(batch.column(0).to_pylist())
            parts.append(np.insert(ids, ends, end_id))
            sizes.append(np.diff(ends, prepend=0) + 1)
            held += len(parts[-1])
            if held >= FILE_TOKENS:
                yield close()
        if doc_ids:
            yield close()

    session.ensure_checkpoint_dir(documents.sparkSession)
    session.prepare(documents.sparkSession)  # texts reach Python a few megabytes at a time
    ordered = (
        documents.select("doc_id", as_bytes().alias("text"))
        .repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    )
    files = ordered.mapInArrow(write, "file string, place long, n_documents long, n_tokens long").checkpoint()
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read every document back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``files`` is what :func:`write_token_files` returned; each is read by one
    task.  ``start`` counts the ids of all documents before, and the checksum
    covers the ids as little-endian unsigned 32-bit integers.
    """
    folder = session.qualified(files.sparkSession, folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _open(folder)
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                with store.open_input_file(os.path.join(base, name)) as file:
                    tokens = TokenFile(file.read())
                rows, begin = [], 0
                for doc_id, end in zip(tokens.doc_ids, tokens.ends.tolist()):
                    crc = zlib.crc32(tokens.tokens(begin, end).astype("<u4").tobytes())
                    rows.append((doc_id, start + begin, end - begin, crc))
                    begin = end
                found = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield found.astype({"doc_id": "Int64"})

    spread = files.select("file", "start").repartition(max(files.count(), 1))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
