"""Token counts under a unigram vocabulary, without building the tokens.

Texts are normalized as the vocabulary asks, white space included, and cut
where no piece can reach across.  An Aho-Corasick automaton lists every
vocabulary piece inside a part; a Viterbi pass over the part then carries, for
each position, only the best score and the number of pieces on the way there.  Ties follow the tokenizers
library: of two equal ways to a position, the one whose last piece starts
earlier wins, and neighbouring unknown characters count as one token unless
the vocabulary can spell them in bytes.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Collection

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offer_lake.llm.texts import WordMemo, as_bytes, kept_in_worker, slices

#: What an unknown character costs beyond the rarest piece.
UNKNOWN_PENALTY = 10.0
#: Characters a text may be cut before: the mark for a space, tab and newline.
CUTS = "▁\t\n"


def load_model(path: str):
    """The SentencePiece file, which also normalizes texts as it was trained to."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def load_pieces(model) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model in id order, with log probabilities.

    Files that store merge ranks instead of probabilities are read by Zipf's
    law: the piece of rank r gets a probability proportional to 1 / (r + 1).
    """
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    if min(score for _, score in pieces) > -100:
        return pieces
    norm = math.log(len(pieces))
    return [(piece, -math.log(1 - max(score, -1e9)) - norm) for piece, score in pieces]


def reserved_pieces(model) -> set[str]:
    """Pieces that no text can match by spelling them: control marks, the unknown piece and single bytes."""
    return {
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
    }


class UnigramCounter:
    """Counts the tokens of words.

    ``pieces`` are (text, log probability) in id order; text never matches the ``reserved`` ones.
    """

    def __init__(self, pieces: list[tuple[str, float]], reserved: Collection[str] = ()):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece and piece not in reserved:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.bytes_known = {f"<0x{b:02X}>" for b in range(256)} <= {piece for piece, _ in pieces}
        self.parts = self._parts({piece for piece, _ in pieces if piece not in reserved})

    def _parts(self, pieces: set[str]) -> re.Pattern:
        """Pattern of the parts whose tokens add up to those of the text."""
        # Neighbouring unknown characters may be one token, so a cut must not part them.
        cuts = {mark for mark in CUTS if self.bytes_known or mark in pieces}
        while crossed := {b for piece in pieces for a, b in zip(piece, piece[1:]) if b in cuts and a not in cuts}:
            cuts -= crossed
        marks = "".join(sorted(cuts))
        return re.compile(f"[{marks}]*[^{marks}]+|[{marks}]+" if marks else "(?s:.+)")

    def count(self, word: str) -> int:
        """Tokens of one word or other part of a normalized text."""
        size = len(word)
        endings: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, piece in self.automaton.iter(word):
            endings[last + 1].append(piece)
        score, tokens, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            best, pieces = -math.inf, endings[end]
            for length, piece_score in pieces:  # the longest, so the earliest to start, comes first
                total = score[end - length] + piece_score
                if total > best:
                    best, tokens[end] = total, tokens[end - length] + 1
            if not pieces or pieces[-1][0] != 1:
                total = score[end - 1] + self.unknown
                if total > best:
                    best, unknown[end] = total, True
                    if self.bytes_known:
                        tokens[end] = tokens[end - 1] + len(word[end - 1].encode())
                    else:
                        tokens[end] = tokens[end - 1] + (not unknown[end - 1])
            score[end] = best
        return tokens[size]


def count_tokens(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``documents`` with ``n_tokens``, the tokens of each whole text.

    ``vocabulary`` is a SentencePiece file that every executor can read; by
    default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names.
    White space counts as far as the vocabulary's normalizer keeps it.  Null
    and empty texts have no tokens.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

        def make() -> tuple:
            model = load_model(path)
            counter = UnigramCounter(load_pieces(model), reserved_pieces(model))
            return model.normalize, counter.parts.findall, WordMemo(counter.count)

        normalize, cut, counts = kept_in_worker("pieces", path, make)
        out = []
        for part in slices(texts):
            counts.trim()
            out += [sum(map(counts.__getitem__, cut(normalize(text.decode("utf-8", "replace"))))) for text in part]
        return pd.Series(out, dtype="int64")

    return documents.drop("n_tokens").withColumn("n_tokens", count(as_bytes()))
