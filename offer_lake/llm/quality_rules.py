"""Quality rules: counts that fail a text outright, then a trained verdict.

The verdict is a logistic regression over hashed words and character
trigrams, weighted by how often a text uses them, fitted on labelled quality
rows and calibrated to probabilities.  The model is linear in the words of a
text, so every distinct word is scored once and a text's score is the mean of
its words' scores.
"""

from __future__ import annotations

import uuid
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offer_lake.llm.texts import (
    WordMemo, as_bytes, kept_in_worker, labelled_sample, repeated_window_words, slices,
)

#: Hash buckets of words and trigrams.
BUCKETS = 1 << 16
#: Labelled texts the classifier is fitted on at most.
FIT_ROWS = 4_000
#: Lowest probability of good quality that keeps a text.
KEEP_FROM = 0.5
#: Fewer words fail a text.
MIN_WORDS = 10
#: Percentage of words in repeated five-word windows above which a text fails.
MAX_REPEAT_PERCENT = 20

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityModel:
    """Weights per hash bucket; ``slope`` and ``offset`` turn a mean weight into a log-odds."""

    weights: np.ndarray
    slope: float
    offset: float


def word_buckets(word: bytes) -> np.ndarray:
    """Hash buckets of a word and of its character trigrams, ends marked."""
    marked = b" " + word + b" "
    grams = [zlib.crc32(marked)] + [zlib.crc32(marked[i:i + 3], 1) for i in range(len(marked) - 2)]
    return np.array(grams, np.int64) % BUCKETS


def count_rules(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """The columns of ``COUNTS`` for one text, given its words."""
    spaces = len(text) - len(text.translate(None, WHITE_SPACE))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.decode("utf-8", "replace")) - spaces,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


def fails_rules(n_words, n_repeat_words):
    """Too short, or too much of the text repeats; for numbers or columns."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _fit_weights(rows: np.ndarray, cols: np.ndarray, share: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by full-batch Adam steps over sparse rows."""
    weight, bias = np.zeros(BUCKETS), 0.0
    mean, power = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    balance = np.where(label == 1, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9))
    for step in range(1, 201):
        margin = np.bincount(rows, weight[cols] * share, len(label)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label) / len(label)
        slope = np.append(np.bincount(cols, error[rows] * share, BUCKETS) + 1e-6 * weight, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        power = 0.99 * power + 0.01 * slope**2
        move = 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-9)
        weight, bias = weight - move[:-1], bias - move[-1]
    return weight, bias


def _calibrate(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make sigmoid(slope * margin + offset) a probability (Platt scaling)."""
    good, bad = int(label.sum()), int(len(label) - label.sum())
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    unit = max(float(np.abs(margin).mean()), 1e-9)
    x = np.column_stack([margin / unit, np.ones_like(margin)])
    theta = np.zeros(2)
    for _ in range(2_000):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        theta -= x.T @ (p - target) / len(label)
    return float(max(theta[0], 1e-3) / unit), float(theta[1])


def fit_quality(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit and calibrate the classifier on labelled texts that pass the count rules.

    At most ``fit_rows`` labelled documents are used, drawn by a hash of their
    id; a fifth of them only calibrates.  Without both kinds of label the
    model keeps every text.
    """

    @F.pandas_udf("buckets binary, shares binary")
    def features(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = text.split()
            if fails_rules(len(words), repeated_window_words(words)):
                out.append((None, None))
                continue
            buckets, counts = np.unique(np.concatenate([word_buckets(w) for w in words]), return_counts=True)
            out.append((buckets.astype(np.int32).tobytes(), (counts / len(words)).astype(np.float32).tobytes()))
        return pd.DataFrame(out, columns=["buckets", "shares"])

    sample = labelled_sample(documents, labels, "quality", fit_rows)
    found = sample.select("label", features(as_bytes()).alias("f")).select("label", "f.*").where("buckets is not null").collect()
    label = np.array([r.label for r in found], float)
    if len(set(label)) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), 1.0, 20.0)
    buckets = [np.frombuffer(r.buckets, np.int32) for r in found]
    shares = [np.frombuffer(r.shares, np.float32) for r in found]
    order = np.argsort([zlib.crc32(b.tobytes()) for b in buckets], kind="stable")
    tune = set(order[: len(order) // 5].tolist())
    if len({label[i] for i in tune}) < 2 or len({x for i, x in enumerate(label) if i not in tune}) < 2:
        tune = set()
    fit = [i for i in range(len(found)) if i not in tune]

    def stacked(chosen: list[int]):
        rows = np.repeat(np.arange(len(chosen)), [len(buckets[i]) for i in chosen])
        return rows, np.concatenate([buckets[i] for i in chosen]), np.concatenate([shares[i] for i in chosen])

    weight, bias = _fit_weights(*stacked(fit), label[fit])
    held = sorted(tune) or fit
    rows, cols, share = stacked(held)
    margin = np.bincount(rows, weight[cols] * share, len(held)) + bias
    slope, offset = _calibrate(margin, label[held])
    return QualityModel(weight.astype(np.float32), slope, slope * bias + offset)


def quality_rules(documents: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """``documents`` with the counts, the probability and the verdict of every text.

    Adds ``n_words``, ``word_chars`` (characters within words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier line),
    ``n_repeat_words`` (words in five-word windows the text holds twice or
    more), ``base_failed``, ``quality_score`` and ``kept``.  A null text
    counts as empty and fails; columns of the same names are replaced.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)
    key = uuid.uuid4().hex

    @F.pandas_udf(COUNTS + ", quality_score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        weights = shared.value.weights
        scores = kept_in_worker("quality", key, lambda: WordMemo(lambda word: float(weights[word_buckets(word)].sum())))
        out = []
        for part in slices(texts):
            scores.trim()
            for text in part:
                words = text.split()
                mean = sum(map(scores.__getitem__, words)) / max(len(words), 1)
                odds = min(max(shared.value.slope * mean + shared.value.offset, -30.0), 30.0)
                out.append((*count_rules(text, words), 1 / (1 + np.exp(-odds))))
        return pd.DataFrame(out, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "quality_score"])

    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "quality_score", "kept", "_rules"]
    judged = documents.drop(*own).withColumn("_rules", judge(as_bytes()))
    return (
        judged.select("*", "_rules.*").drop("_rules")
        .withColumn("base_failed", fails_rules(F.col("n_words"), F.col("n_repeat_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= keep_from))
    )
