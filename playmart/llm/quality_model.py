"""Text quality by regularised quadratic discriminant analysis.

A text is described by statistics of its bytes, words and lines, transformed to be roughly
normal. Each class gets a mean and a covariance, shrunk towards a multiple of the identity.
A score is the difference of the two log densities, each a Mahalanobis distance taken with
the inverse of the class's Cholesky factor, which is computed once per model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHRINKAGE = 0.1
#: Statistics of few words say little: a text's distance from the average counts by n / (n + FEW) at n words.
FEW = 20

_UPPER, _LOWER, _DIGIT, _END, _PAUSE, _SYMBOL, _OTHER = range(7)
_KIND = np.full(256, -1)
for _kind, _chars in {
    _UPPER: range(65, 91), _LOWER: [*range(97, 123), *range(128, 256)], _DIGIT: range(48, 58), _END: b".!?", _PAUSE: b",;:'\"()-",
    _SYMBOL: b"#*$%&|<>", _OTHER: b"+/=@[\\]^_`{}~",
}.items():
    _KIND[list(_chars)] = _kind
_BYTE_KINDS = (_KIND[:, None] == np.arange(7)).astype(float)

FEATURES = [
    "words", "word_length", "different_words", "repeated_phrases", "commonest_words", "capitals", "digits", "ends", "pauses",
    "symbols", "other_marks", "words_per_line", "repeated_lines",
]


def features(text: bytes | None) -> list[float]:
    """The statistics named in ``FEATURES`` of a whole UTF-8 text; a null text counts as empty."""
    text = text or b""
    words = text.split()
    n = len(words)
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_KINDS
    visible = max(1.0, kinds.sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    phrases = max(1, n - 2)
    shares = [
        len(set(words)) / max(1, n),
        1 - len(set(zip(words, words[1:], words[2:]))) / phrases if n > 2 else 0.0,
        sum(map(len, words)) and sum(1 for w in words if len(w) < 4) / n,
        kinds[_UPPER] / max(1.0, kinds[_UPPER] + kinds[_LOWER]),
        *[kinds[k] / visible for k in (_DIGIT, _END, _PAUSE, _SYMBOL, _OTHER)],
    ]
    return [
        np.log1p(n), np.log1p(visible / max(1, n)), *np.arcsin(np.sqrt(np.clip(shares, 0, 1))), np.log1p(n / max(1, len(lines))),
        np.arcsin(np.sqrt(1 - len(set(lines)) / max(1, len(lines)) if lines else 0.0)),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Standardised class densities; ``factors`` are inverse Cholesky factors of the covariances."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    offset: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of the good class for each row of ``FEATURES``."""
        if not len(self.means):
            return np.full(len(x), 1 / (1 + np.exp(-self.offset)))
        n = np.expm1(x[:, :1])
        z = (x - self.centre) / self.scale * n / (n + FEW)
        bad, good = [np.square((z - m) @ f.T).sum(axis=1) for m, f in zip(self.means, self.factors)]
        return 1 / (1 + np.exp(-np.clip((bad - good) / 2 + self.offset, -500, 500)))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each class: the sums of 1, x and x x' over a partition, as numbered cells."""
    d = len(FEATURES) + 1
    total = np.zeros((2, d, d))
    for batch in batches:
        if batch.num_rows:
            x = np.stack(batch.column("x").to_numpy(zero_copy_only=False))
            x = np.hstack([np.ones((len(x), 1)), x])
            label = batch.column("label").to_numpy(zero_copy_only=False)
            for k in (0, 1):
                total[k] += x[label == k].T @ x[label == k]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fits the model to ``x`` (features) and ``label`` (0 or 1; others are passed over).

    All rows count: their sums are added up by Spark, and the driver gets a few hundred
    numbers. If a class has no rows, every score is the share of good rows, or a half.
    """
    cells = labelled.mapInArrow(_sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    d = len(FEATURES) + 1
    total = np.zeros(2 * d * d)
    for cell, value in cells.collect():
        total[cell] = value
    total = total.reshape(2, d, d)
    n = total[:, 0, 0]
    offset = float(np.log((n[1] + 1) / (n[0] + 1)))
    if not n.all():
        return QualityModel(*[np.empty(0)] * 4, offset if n.any() else 0.0)
    both = total.sum(axis=0) / n.sum()
    centre = both[0, 1:]
    scale = np.sqrt(np.maximum(np.diag(both)[1:] - centre**2, 1e-6))
    means, factors = [], []
    for k in (0, 1):
        mean = total[k, 0, 1:] / n[k]
        cov = (total[k, 1:, 1:] / n[k] - np.outer(mean, mean)) / np.outer(scale, scale)
        level = max(np.trace(cov) / len(cov), 1e-3)
        factor = np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * level * np.eye(len(cov))))
        means.append((mean - centre) / scale)
        factors.append(factor)
        offset += (1 if k else -1) * float(np.log(np.diag(factor)).sum())
    return QualityModel(centre, scale, np.array(means), np.array(factors), offset)


def text_features(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    return of(text.cast("binary"))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The model's score of a whole text: 0 to 1, higher for better texts."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([features(t) for t in texts])) if len(texts) else [], dtype=float)

    return of(text.cast("binary"))


def in_held_out_fold(key: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a row belongs to the fold that training never sees. Rows without a key don't."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """A model from all labelled documents outside the held-out fold."""
    marks = labels.where(~in_held_out_fold(F.col(key))).select(F.col(key).alias("key"), F.col(label).alias("label")).where("label in (0, 1)")
    described = docs.select(F.col(key).alias("key"), text_features(F.col(text)).alias("x"))
    return fit(described.join(marks, "key").select("x", "label"))
