"""Byte-pair encoding of whole texts, one distinct word at a time.

A tokenizer file of the kind read here lower-cases a text, cuts it at white
space and punctuation, and merges the symbols of each piece on its own, so
equal words always get equal ids.  Distinct pieces are merged together, many
at once, in arrays; everything outside the Latin letters and ASCII signs goes
through the tokenizers library itself.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offer_lake.llm.texts import MEMO_WORDS

_PLAIN = re.compile("[!-~¡-ɏ]+")
_NONE = np.int32(1 << 30)

#: Stands for the end of a line among the ids of pieces; no ids hold four such bytes in a row.
_LINE_END = b"\xff\xff\xff\xff"

#: Ids of one word, as little-endian unsigned 32-bit integers.
Ids = bytes


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(hidden)) for b in range(256)]


def _spelled_out(pattern: str) -> str:
    """``pattern`` for lower-cased plain words, its classes of letters and numbers listed one by one."""
    signs = set("".join(map(chr, range(0x21, 0x250))).lower())
    for kind in "LN":
        pattern = pattern.replace(rf"\p{{{kind}}}", "".join(sorted(c for c in signs if unicodedata.category(c)[0] == kind)))
    return pattern


class WordBpe:
    """Encodes words exactly as the tokenizer file at ``path`` does."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        layout = json.loads(text)
        vocabulary, end = layout["model"]["vocab"], layout["model"]["end_of_word_suffix"]
        self.specials = [token["content"] for token in layout["added_tokens"]]
        self.cut = re.compile(f'(?:{_spelled_out(layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])})|\\n')
        symbols = _byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols], np.int32)
        self.final = np.array([vocabulary[s + end] for s in symbols], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in layout["model"]["merges"]]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        # What was met lately, and what was met before that; what neither holds is encoded anew.
        self.words: dict[bytes, Ids] = {}
        self.words_before: dict[bytes, Ids] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; ``_NONE`` where they don't merge."""
        wanted = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)

    def merge(self, pieces: list[str]) -> list[Ids]:
        """Ids of each piece: the best-ranked pair merges, leftmost first, until none is left."""
        out: list[Ids] = [b""] * len(pieces)
        raw = [piece.encode() for piece in pieces]
        order = sorted(range(len(raw)), key=lambda i: len(raw[i]))
        start = 0
        while start < len(order):  # pieces of like length share an array
            room = max(8, 2 * len(raw[order[start]]))
            stop = start
            while stop < len(order) and len(raw[order[stop]]) <= room and (stop - start) * room < 1 << 16:
                stop += 1
            chosen = order[start:stop]
            for i, ids in zip(chosen, self._merge_alike([raw[i] for i in chosen])):
                out[i] = ids
            start = stop
        return out

    def _merge_alike(self, raw: list[bytes]) -> list[Ids]:
        count, size = len(raw), np.array([len(r) for r in raw])
        width = int(size.max())
        letters = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in raw), np.uint8).reshape(count, width)
        column = np.arange(width)
        ids = np.where(column < size[:, None], self.inner[letters], -1)
        ids[np.arange(count), size - 1] = self.final[letters[np.arange(count), size - 1]]
        # A column of -1 at either side stands for "no neighbour".
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=-1)
        after = np.tile(np.arange(1, width + 3), (count, 1))
        before = np.tile(np.arange(-1, width + 1), (count, 1))
        rank = np.full(ids.shape, _NONE, np.int32)
        rank[:, 1:-1] = self._rank(ids[:, 1:-1], ids[:, 2:])
        row = np.arange(count)
        while len(row):
            at = rank[row].argmin(axis=1)
            best = rank[row, at]
            open_ = best < _NONE
            row, at, best = row[open_], at[open_], best[open_]
            gone = after[row, at]
            behind = after[row, gone]
            ids[row, at] = self.merged[best]
            ids[row, gone] = -2
            rank[row, gone] = _NONE
            after[row, at] = behind
            before[row, behind] = at
            ahead = before[row, at]
            rank[row, at] = self._rank(ids[row, at], ids[row, behind])
            rank[row, ahead] = self._rank(ids[row, ahead], ids[row, at])
        kept = ids >= 0
        flat = ids[kept].astype("<u4").tobytes()
        ends = 4 * np.cumsum(kept.sum(axis=1))
        return [flat[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def encode_words(self, words: Iterable[bytes], known: Callable[[list[str]], list[Ids | None]] | None = None) -> list[Ids]:
        """Ids of words free of ASCII white space.

        ``known`` may look up the ids of distinct pieces; those it doesn't
        hold are merged.  All words are cut in one pass, as lines of a text.
        Pieces are forgotten again: most new words have new ones, so keeping
        them would double the memory and save little work.
        """
        words = list(words)
        if not words:
            return []
        texts = b"\n".join(words).decode("utf-8", "replace").split("\n")
        plain = [bool(_PLAIN.fullmatch(text)) and not ("<" in text and any(s in text for s in self.specials)) for text in texts]
        found = self.cut.findall("\n".join(compress(texts, plain)).lower())
        ids: dict[str, Ids] = {"\n": _LINE_END}
        pieces = sorted(set(found).difference(ids))
        if known is not None and pieces:
            ids.update((piece, own) for piece, own in zip(pieces, known(pieces)) if own is not None)
            pieces = [piece for piece in pieces if piece not in ids]
        ids.update(zip(pieces, self.merge(pieces)))
        lines = iter(b"".join(map(ids.__getitem__, found)).split(_LINE_END))
        return [next(lines) if own else self._encode_by_library(text) for own, text in zip(plain, texts)]

    def _encode_by_library(self, text: str) -> Ids:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_texts(self, texts: pa.Array | list[bytes], known: Callable[[list[str]], list[Ids | None]] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, one text after another, and where those of each text end.

        Every distinct word is looked up once, and encoded only if it wasn't
        met before; Arrow finds the distinct words and repeats their ids.
        """
        if len(self.words) > MEMO_WORDS // 2:
            self.words_before, self.words = self.words, {}
        split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        places = split.flatten().dictionary_encode()
        words = places.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        own = list(map(self.words.get, words))
        for source in (self.words_before.get, None):
            open_ = [i for i, ids in enumerate(own) if ids is None]
            missing = [words[i] for i in open_]
            for i, word, ids in zip(open_, missing, map(source, missing) if source else self.encode_words(missing, known)):
                if ids is not None:
                    own[i] = self.words[word] = ids
        coded = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, own)]) // 4, pa.int32()), pa.array(np.frombuffer(b"".join(own), "<u4"))
        ).take(places.indices)
        word_ends = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        return coded.flatten().to_numpy(), coded.offsets.to_numpy()[word_ends].astype(np.int64)
