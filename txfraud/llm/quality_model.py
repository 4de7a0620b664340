"""A quality classifier learnt from trusted good texts and unlabelled web text.

Each text is summed up in a few figures about its words, signs and lines.  The
classifier adds a weight for the range that each figure lies in.  It minimises
the non-negative unbiased risk for positive and unlabelled data: the loss on
unlabelled text counts as that of bad text once the expected share of good
text in it is taken off, and that difference is kept from falling below zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfraud.llm.text import utf8

TRAIN_ROWS = 20_000  # good texts, and as many unlabelled ones, that the classifier is fitted on
RANGES = 24
FIGURES = 11
_UPPER, _DIGITS = bytes(range(65, 91)), b"0123456789"
_LOWER = bytes(range(97, 123))
_MARKS = b".,;:'\"()-"
_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _MARKS)


def _summary(text: bytes) -> list[float]:
    words = text.split()
    n, size = len(words), max(len(text), 1)
    kinds = set(words)
    letters = len(text) - len(text.translate(None, _LOWER + _UPPER))
    lines = [x for x in text.split(b"\n") if x.strip()]
    without = lambda signs: (size - len(text.translate(None, signs))) / size if text else 0.0
    pairs = len(set(zip(words, words[1:]))) / (n - 1) if n > 1 else 1.0
    return [
        np.log1p(n),
        len(kinds) / max(n, 1) * np.log1p(n),  # varied words, which long texts have fewer of
        pairs,
        without(_UPPER) * size / max(letters, 1),
        without(_DIGITS),
        without(_SIGNS),
        without(_MARKS),
        size / max(n, 1),
        letters / size,
        1 - len(set(lines)) / max(len(lines), 1),
        n / max(len(lines), 1),
    ]


def figures(text: str | Column) -> Column:
    """``FIGURES`` numbers about each whole text; null counts as empty."""

    def measure(texts: pa.Array) -> pa.Array:
        return pa.array((_summary(t.as_py()) for t in utf8(texts)), pa.list_(pa.float32()))

    return F.arrow_udf(measure, "array<float>")(text)


class QualityModel(NamedTuple):
    bounds: np.ndarray  # per figure, the inner bounds of its ranges
    weights: np.ndarray  # per figure and range
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that a text with these figures is good."""
        places = np.stack([np.searchsorted(b, c, "right") for b, c in zip(self.bounds, x.T)], 1)
        return 1 / (1 + np.exp(-(self.weights[np.arange(x.shape[1]), places].sum(1) + self.bias)))


def fit_risk(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1000, rate: float = 0.2,
             decay: float = 1e-5) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss by Adam.

    ``prior`` is the share of good texts among the unlabelled.  When the risk
    of bad text falls below zero, a step raises it again instead.
    """
    quantiles = np.linspace(0, 1, RANGES + 1)[1:-1]
    # Bounds from both sides of the middle: half by rows, half evenly over the values, so rare extremes get ranges.
    bounds = np.sort(np.concatenate([
        np.quantile(unlabelled, quantiles, axis=0),
        np.linspace(unlabelled.min(0), unlabelled.max(0), RANGES + 1)[1:-1],
    ]), axis=0).T
    width = bounds.shape[1] + 1
    place = lambda x: np.stack([np.searchsorted(b, c, "right") + i * width for i, (b, c) in enumerate(zip(bounds, x.T))], 1)
    p, u = place(good), place(unlabelled)
    size = len(bounds) * width
    w, bias = np.zeros(size + 1), np.log(prior / (1 - prior))
    first, second = np.zeros(size + 1), np.zeros(size + 1)

    def gradient(rows: np.ndarray, per_row: np.ndarray) -> np.ndarray:
        out = np.bincount(rows.ravel(), np.repeat(per_row, rows.shape[1]), size + 1)
        out[size] = per_row.sum()
        return out

    for step in range(1, steps + 1):
        f_p, f_u = (w[r].sum(1) + w[size] + bias for r in (p, u))
        s_p, s_u = 1 / (1 + np.exp(-f_p)), 1 / (1 + np.exp(-f_u))
        as_bad = np.logaddexp(0, f_u).mean() - prior * np.logaddexp(0, f_p).mean()
        bad = gradient(u, s_u / len(u)) - prior * gradient(p, s_p / len(p))
        g = (prior * gradient(p, (s_p - 1) / len(p)) + bad) if as_bad >= 0 else -bad
        g = g + decay * w
        first = 0.9 * first + 0.1 * g
        second = 0.999 * second + 0.001 * g * g
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(bounds, w[:size].reshape(len(bounds), width), float(bias + w[size]))


def fit(measured: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
        rows: int = TRAIN_ROWS) -> QualityModel:
    """Fit on ``measured`` (``key``, ``figures``) and the labels of some of its rows.

    Labels give the trusted good texts and, by their share of good ones, the
    class prior.  About ``rows`` good and ``rows`` unlabelled texts are used, all
    if there are fewer: those whose hash of ``key`` lies below a threshold, so
    no more reach the driver however many there are.  Without a good text every
    score is the prior.
    """
    shares = labels.agg(F.avg(F.col(label).cast("double")).alias("good")).first()
    prior = min(max(shares["good"] if shares["good"] is not None else 0.5, 0.01), 0.99)

    def take(df: DataFrame) -> np.ndarray:
        n = df.count()
        if n > rows:
            df = df.where(F.xxhash64(key) < F.lit(int(2**64 * (rows / n)) - 2**63))
        return np.array(sorted(r[0] for r in df.select("figures").collect()), float)

    good = take(measured.join(labels.where(F.col(label) == 1).select(key), key, "left_semi"))
    unlabelled = take(measured)
    if not len(good):
        return QualityModel(np.zeros((FIGURES, 0)), np.zeros((FIGURES, 1)), float(np.log(prior / (1 - prior))))
    return fit_risk(good, unlabelled, prior)


def score(figures_column: str | Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of texts measured by :func:`figures`; higher means good is likelier."""

    def apply(column: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array(column.to_pylist(), float).reshape(len(column), -1)))

    return F.arrow_udf(apply, "double")(figures_column)
