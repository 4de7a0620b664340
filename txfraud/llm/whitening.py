"""Whitening of embedding vectors: principal components of equal variance.

Vectors are put on a grid first (``steps`` to the unit), so that counts and
sums are exact and copies of a vector are equal.  The covariance is taken over
the distinct grid vectors: tasks add up centred products, and Spark sums them
per cell.  Only the matrix itself, whose size depends on the number of
dimensions alone, is decomposed on the driver: a Cholesky factorisation with
pivoting gives a triangular factor whose columns a one-sided Jacobi method then
rotates until they are orthogonal.  Their squared norms are the eigenvalues and
their directions the components, both to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfraud.llm.scratch import written

STEPS = 256
FARTHEST = 1 << 31  # grid numbers beyond this are not finite for any practical purpose


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with their ``sums`` per dimension; one row of ``components`` per eigenvalue."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        return self.eigenvalues / self.trace if self.trace else self.eigenvalues


def on_grid(vector: str, steps: int = STEPS) -> Column:
    """The vector as whole numbers of grid steps; null if it is null or an entry is null or not finite."""
    entries = F.transform(vector, lambda c: c.cast("double") * steps)
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < FARTHEST, F.lit(False)))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1) if len(values) else np.zeros((len(vectors), 0), np.int64)


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``l`` with ``l @ l.T == a`` and one column per rank; its rows are triangular in the order of the pivots."""
    a = a.copy()
    left = a.diagonal().copy()
    smallest = len(a) * np.finfo(float).eps * left.max(initial=0.0)
    columns: list[np.ndarray] = []
    while len(columns) < len(a) and left[pivot := int(left.argmax())] > smallest:
        column = a[:, pivot].copy()
        for before in columns:
            column -= before[pivot] * before
        column /= np.sqrt(column[pivot])
        left -= column**2
        left[pivot] = -1.0
        columns.append(column)
    return np.array(columns).T.reshape(len(a), len(columns))


def jacobi_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor with its columns rotated, two at a time, until all are orthogonal.

    The pairs of one step are disjoint and are rotated together; the steps of a
    sweep bring every column together with every other, as in a round-robin.
    """
    columns = factor.T.copy()
    rank = len(columns)
    if rank % 2:
        columns = np.vstack([columns, np.zeros((1, columns.shape[1]))])
    order = np.arange(len(columns))
    for _ in range(sweeps if rank > 1 else 0):
        largest = 0.0
        for _ in range(len(order) - 1):
            p, q = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            x, y = columns[p], columns[q]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            size = np.sqrt(xx * yy)
            cosine = np.abs(np.divide(xy, size, out=np.zeros_like(xy), where=size > 0))
            largest = max(largest, float(cosine.max()))
            turn = cosine > 1e-16
            tau = np.divide(yy - xx, 2 * xy, out=np.zeros_like(xy), where=turn)
            t = np.where(tau < 0, -1.0, 1.0) / (np.abs(tau) + np.hypot(1.0, tau))
            c = np.where(turn, 1 / np.hypot(1.0, t), 1.0)
            s = np.where(turn, c * t, 0.0)
            columns[p], columns[q] = c[:, None] * x - s[:, None] * y, s[:, None] * x + c[:, None] * y
            order[1:] = np.roll(order[1:], 1)
        if largest < 1e-15:
            break
    return columns[:rank].T


def eigen(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, largest first, and a unit eigenvector for each as a row."""
    columns = jacobi_columns(pivoted_cholesky(covariance))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, (columns[:, order] / norms[order]).T


def fit(vectors: DataFrame, vector: str = "vector", components: int | None = None) -> Whitening:
    """Learn the whitening of grid vectors (see :func:`on_grid`), each distinct one counted once.

    Null vectors are left out, and vectors of another length than most (on a
    tie, the longest) as well.  ``components`` limits their number.  Without any
    variance, as in an empty table or one with a single vector, there are none.
    """
    distinct = written(vectors.select(F.col(vector).alias("x")).where("x is not null").distinct(), "distinct_vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    d, n = (lengths["length"], lengths["count"]) if lengths else (0, 0)
    distinct = distinct.where(F.size("x") == d)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(d, np.int64)
        for batch in batches:
            total += _matrix(batch.column(0)).sum(0)
        yield pa.RecordBatch.from_pydict({"i": np.arange(d, dtype=np.int32), "s": total})

    s = np.zeros(d, np.int64)
    for row in distinct.mapInArrow(sums, "i int, s long").groupBy("i").agg(F.sum("s").alias("s")).collect():
        s[row["i"]] = row["s"]

    upper = np.triu_indices(d)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            centred = (_matrix(batch.column(0)) * n - s) / n
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(upper[0]), dtype=np.int32), "s": total[upper]})

    covariance = np.zeros((d, d))
    cells = distinct.mapInArrow(products, "cell int, s double").groupBy("cell").agg(F.sum("s").alias("s"))
    for row in cells.collect():
        i, j = upper[0][row["cell"]], upper[1][row["cell"]]
        covariance[i, j] = covariance[j, i] = row["s"] / n
    values, directions = eigen(covariance)
    values, directions = values[:components], directions[:components]
    scaled = directions / np.sqrt(values)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, s, directions, values, float(np.trace(covariance)), float(error))


def whiten(vector: str, model: Whitening) -> Column:
    """``deviation`` and the ``whitened`` coordinates of a grid vector.

    ``deviation`` is the squared distance from the mean times ``n`` squared, as
    an exact whole number, or null where that exceeds a long.  A vector that is
    null or of another length than the model's gives null.
    """
    n, sums = model.n, model.sums
    scaled = (model.components / np.sqrt(model.eigenvalues)[:, None]).T

    @F.arrow_udf("deviation long, whitened array<double>")
    def projected(vectors: pa.Array) -> pa.Array:
        fits = np.array([v.is_valid and len(v) == len(sums) for v in vectors], bool)
        off = _matrix(vectors.filter(pa.array(fits))) * n - sums
        size = (off.astype(float) ** 2).sum(1)
        coordinates = (off / n) @ scaled if n else np.zeros((len(off), 0))
        deviation = pa.array((off * off).sum(1), mask=size >= 2.0**63)
        offsets = np.arange(len(off) + 1, dtype=np.int32) * coordinates.shape[1]
        found = pa.StructArray.from_arrays(
            [deviation, pa.ListArray.from_arrays(offsets, coordinates.ravel())], ["deviation", "whitened"]
        )
        return found.take(pa.array(np.cumsum(fits) - 1, mask=~fits))

    return projected(vector)
