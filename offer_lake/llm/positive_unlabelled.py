"""Quality classifier learned from trusted good texts and unlabelled web text.

Positive-unlabelled learning: a linear model minimises the non-negative
unbiased risk (Kiryo et al., 2017), which needs good examples, unlabelled
examples and the share of good texts among the unlabelled (the class prior),
but no bad examples.

A text is described by the shapes of its words (letters folded to one class,
so every language shares them) and by how much of it repeats.
"""

from __future__ import annotations

import re
import uuid
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offer_lake.llm.texts import (
    WordMemo, as_bytes, drawn_by_hash, kept_in_worker, labelled_sample, repeated_window_words, slices,
)

#: Texts of each kind, trusted and unlabelled, the model is fitted on at most.
FIT_ROWS = 8_000
SHAPES = 256

_LETTERS = bytes(
    65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256)
)
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


@dataclass(frozen=True)
class PositiveUnlabelledModel:
    """Linear model over standardised features; ``prior`` is the share of good texts it assumed."""

    weights: np.ndarray
    bias: float
    centre: np.ndarray
    spread: np.ndarray
    prior: float


def word_shape(word: bytes) -> int:
    """Bucket of a word's shape: ``Word!!`` and ``Other!!!`` share one."""
    return zlib.crc32(_RUN.sub(rb"\1\1", word.translate(_LETTERS))) % SHAPES


def text_features(words: list[bytes], shapes: WordMemo) -> np.ndarray:
    """Share of words per shape, of words equal to the one before, and of words in repeated windows."""
    n = len(words)
    out = np.zeros(SHAPES + 3)
    if not n:
        out[-1] = 1
        return out
    out[:SHAPES] = np.bincount(np.fromiter(map(shapes.__getitem__, words), np.int64, n), minlength=SHAPES) / n
    out[SHAPES] = sum(map(bytes.__eq__, words[1:], words)) / n
    out[SHAPES + 1] = repeated_window_words(words) / n
    return out


def minimise_risk(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and bias with the least non-negative unbiased risk under the logistic loss.

    The risk is ``prior * loss(good, +) + max(0, loss(unlabelled, -) - prior *
    loss(good, -))``.  Where the second part falls below zero, the step goes
    uphill on it instead, which is what keeps the model from overfitting.
    """
    theta = np.zeros(good.shape[1] + 1)
    mean, power = np.zeros_like(theta), np.zeros_like(theta)
    good = np.column_stack([good, np.ones(len(good))])
    unlabelled = np.column_stack([unlabelled, np.ones(len(unlabelled))])
    for step in range(1, steps + 1):
        p_good = 1 / (1 + np.exp(-np.clip(good @ theta, -30, 30)))
        p_all = 1 / (1 + np.exp(-np.clip(unlabelled @ theta, -30, 30)))
        as_bad = -np.log1p(-np.minimum(p_all, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p_good, 1 - 1e-12)).mean()
        up = prior * ((p_good - 1) @ good) / len(good)
        down = p_all @ unlabelled / len(unlabelled) - prior * (p_good @ good) / len(good)
        slope = (up + down if as_bad >= 0 else -down) + 1e-4 * theta
        mean = 0.9 * mean + 0.1 * slope
        power = 0.99 * power + 0.01 * slope**2
        theta = theta - 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-9)
    return theta[:-1], float(theta[-1])


def estimate_prior(labels: DataFrame, label: str = "quality") -> float:
    """Share of good texts among the labelled ones, kept inside (0, 1)."""
    share = labels.where(F.col(label).isNotNull()).agg(F.avg(F.col(label).cast("double"))).first()[0]
    return min(max(share if share is not None else 0.5, 0.05), 0.98)


def fit_positive_unlabelled(
    documents: DataFrame, labels: DataFrame, prior: float | None = None, fit_rows: int = FIT_ROWS
) -> PositiveUnlabelledModel:
    """Fit on documents labelled good and on documents of any kind.

    Up to ``fit_rows`` of each are drawn by a hash of their id.  Only labels
    of good quality are learned from; ``prior`` is estimated when not given.
    Without a good text, every text scores the prior.
    """

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        shapes = WordMemo(word_shape)
        return pd.Series([text_features(text.split(), shapes).astype(np.float32).tobytes() for text in texts])

    def gathered(rows: DataFrame) -> np.ndarray:
        found = rows.select(features(as_bytes()).alias("f")).collect()
        return np.array([np.frombuffer(r.f, np.float32) for r in found], float).reshape(-1, SHAPES + 3)

    prior = estimate_prior(labels) if prior is None else prior
    good = gathered(labelled_sample(documents, labels.where("quality = 1"), "quality", fit_rows))
    share = fit_rows / max(documents.count(), 1)
    unlabelled = gathered(documents.where(drawn_by_hash(share, "doc_id", F.lit("unlabelled"))))
    width = SHAPES + 3
    if not len(good) or not len(unlabelled):
        return PositiveUnlabelledModel(np.zeros(width), float(np.log(prior / (1 - prior))), np.zeros(width), np.ones(width), prior)
    centre = good.mean(axis=0)
    spread = np.maximum(unlabelled.std(axis=0), 0.01)
    weights, bias = minimise_risk((good - centre) / spread, (unlabelled - centre) / spread, prior)
    return PositiveUnlabelledModel(weights, bias, centre, spread, prior)


def score_quality(documents: DataFrame, model: PositiveUnlabelledModel, threshold: float = 0.3) -> DataFrame:
    """``documents`` with ``score``, the probability of good quality, and ``predicted``.

    ``predicted`` is 1 from ``threshold`` up.  Whole texts are read; a null
    text is scored as an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    key = uuid.uuid4().hex

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = shared.value
        shapes = kept_in_worker("shapes", key, lambda: WordMemo(word_shape))
        out = []
        for part in slices(texts):
            shapes.trim()
            rows = np.array([text_features(text.split(), shapes) for text in part])
            odds = ((rows - found.centre) / found.spread) @ found.weights + found.bias
            out.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    scored = documents.drop("score", "predicted").withColumn("score", score(as_bytes()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
