"""Byte-pair encoding with a lexicon of frequent words, and decoding.

The words a corpus uses most are encoded once and compiled into a minimal
acyclic transducer: words share the states of their prefixes and their
suffixes, and the numbers on the path of a word add up to its place in a
table of token ids.  The transducer is one file that Spark ships to every
executor, where all Python workers map the same memory.  Words it doesn't
hold are merged exactly as the tokenizer merges them.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from offer_lake import session
from offer_lake.llm.texts import as_bytes, kept_in_worker
from offer_lake.llm.word_bpe import Ids, WordBpe, default_tokenizer

#: Words compiled into the lexicon at most.
LEXICON_WORDS = 20_000
#: Longer words are left to the merger.
LONGEST_WORD = 40
#: Texts encoded together.
ROWS_AT_ONCE = 500


def compile_lexicon(entries: dict[bytes, Ids]) -> bytes:
    """The transducer of the given words as one block of bytes.

    States are made minimal while words arrive in byte order: once no later
    word can pass through a state, it is replaced by an equal earlier one.
    """
    words = sorted(w for w in entries if 0 < len(w) <= LONGEST_WORD)
    letters = sorted({b for w in words for b in w})
    arcs: list[dict[int, int]] = [{}, {}]  # state 0 is the dead end, state 1 the start
    final = [False, False]
    known: dict[tuple, int] = {}
    open_path = [1]  # states along the previous word, not yet made minimal
    previous = b""

    def close(depth: int) -> None:
        """Make the states of the previous word below ``depth`` minimal."""
        while len(open_path) - 1 > depth:
            state = open_path.pop()
            shape = (final[state], *sorted(arcs[state].items()))
            arcs[open_path[-1]][previous[len(open_path) - 1]] = known.setdefault(shape, state)

    for word in words:
        shared = len(os.path.commonprefix([word, previous]))
        close(shared)
        for letter in word[shared:]:
            arcs.append({})
            final.append(False)
            arcs[open_path[-1]][letter] = len(arcs) - 1
            open_path.append(len(arcs) - 1)
        final[open_path[-1]] = True
        previous = word
    close(0)

    used = [0, 1, *sorted(known.values())]
    place = {state: i for i, state in enumerate(used)}
    column = {letter: i + 1 for i, letter in enumerate(letters)}
    width = len(letters) + 1
    following = np.zeros((len(used), width), np.int32)
    skipped = np.zeros((len(used), width), np.int32)
    size: dict[int, int] = {}

    def words_below(state: int) -> int:
        if state not in size:
            total = int(final[state])
            for letter, target in sorted(arcs[state].items()):
                following[place[state], column[letter]] = place[target]
                skipped[place[state], column[letter]] = total
                total += words_below(target)
            size[state] = total
        return size[state]

    words_below(1)
    column_of = np.zeros(256, np.uint8)
    column_of[letters] = np.arange(1, width)
    ids = [entries[w] for w in words]
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int64)
    head = np.array([len(used), width, len(words)], np.int64)
    return b"".join([
        head.tobytes(), ends.tobytes(), following.tobytes(), skipped.tobytes(), column_of.tobytes(),
        np.array([final[s] for s in used], np.uint8).tobytes(), *ids,
    ])


class Lexicon:
    """A compiled lexicon, mapped from its file."""

    def __init__(self, path: str):
        block = np.memmap(path, np.uint8, "r")
        states, width, words = (int(x) for x in block[:24].view(np.int64))
        at = 24

        def take(count: int, kind: type) -> np.ndarray:
            nonlocal at
            part = block[at:at + count * np.dtype(kind).itemsize].view(kind)
            at += part.nbytes
            return part

        self.ends = take(words + 1, np.int64)
        self.following = take(states * width, np.int32)
        self.skipped = take(states * width, np.int32)
        self.column_of = take(256, np.uint8)
        self.final = take(states, np.uint8)
        self.ids = block[at:]
        self.width = width

    def find(self, words: list[str]) -> list[Ids | None]:
        """Ids of each word, or None; all words walk the transducer side by side."""
        raw = [word.encode() for word in words]
        size = np.array([len(r) for r in raw])
        letters = np.frombuffer(b"".join(r[:LONGEST_WORD].ljust(LONGEST_WORD, b"\0") for r in raw), np.uint8)
        letters = self.column_of[letters.reshape(len(raw), LONGEST_WORD)]
        state, place = np.ones(len(raw), np.int64), np.zeros(len(raw), np.int64)
        for i in range(min(int(size.max(initial=0)), LONGEST_WORD)):
            row = np.flatnonzero((size > i) & (state > 0))
            arc = state[row] * self.width + letters[row, i]
            place[row] += self.skipped[arc]
            state[row] = self.following[arc]
        found = (self.final[state] == 1) & (size <= LONGEST_WORD)
        out: list[Ids | None] = [None] * len(raw)
        for i in np.flatnonzero(found).tolist():
            out[i] = self.ids[self.ends[place[i]]:self.ends[place[i] + 1]].tobytes()
        return out


def frequent_words(documents: DataFrame, count: int = LEXICON_WORDS) -> list[str]:
    """The words used most in all texts, in lower case."""
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}]+"))
    top = (
        documents.select(words.alias("word")).where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), "word").limit(count)
    )
    return [row.word for row in top.collect()]


def ship_lexicon(documents: DataFrame, tokenizer: str | None = None, count: int = LEXICON_WORDS) -> str:
    """Compile the frequent words of ``documents`` and send the file to all executors.

    Returns the name under which ``SparkFiles`` finds it; executors that join
    later fetch it too.
    """
    words = frequent_words(documents, count)
    bpe = WordBpe(tokenizer or default_tokenizer())
    block = compile_lexicon({w.encode(): ids for w, ids in zip(words, bpe.merge(words))})
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="lexicon-")), name)
    with open(path, "wb") as file:
        file.write(block)
    documents.sparkSession.sparkContext.addFile(path)
    return name


def encode_and_decode(documents: DataFrame, lexicon: str, tokenizer: str | None = None) -> DataFrame:
    """``documents`` with ``token_ids`` and ``decoded``, the text they spell, in place of ``text``.

    ``lexicon`` is the name :func:`ship_lexicon` returned; it changes the
    speed only.  Ids and decoded text equal those of the tokenizers library
    without added special tokens, and with special tokens kept on decoding.
    Null and empty texts have no ids and decode to an empty text.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer or default_tokenizer()
        bpe = kept_in_worker("bpe", path, lambda: WordBpe(path))
        known = kept_in_worker("lexicon", lexicon, lambda: Lexicon(SparkFiles.get(lexicon)))
        spelled = kept_in_worker("spelling", path, lambda: pa.array([
            bpe.tokenizer.id_to_token(i) for i in range(bpe.tokenizer.get_vocab_size(with_added_tokens=True))
        ], pa.string()))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids, ends = bpe.encode_texts(part.column(part.num_columns - 1), known.find)
                flat, offsets = pa.array(ids.view(np.int32)), pa.array(np.insert(ends, 0, 0), pa.int32())
                decoded = pc.binary_join(pa.ListArray.from_arrays(offsets, spelled.take(flat)), " ")
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.ListArray.from_arrays(offsets, flat), decoded], [*part.schema.names[:-1], "token_ids", "decoded"]
                )

    session.prepare(documents.sparkSession)  # texts reach Python a few megabytes at a time
    others = documents.drop("text", "token_ids", "decoded")
    schema = StructType([*others.schema.fields]).add("token_ids", ArrayType(IntegerType())).add("decoded", StringType())
    return documents.select(*others.columns, as_bytes().alias("text")).mapInArrow(convert, schema)
