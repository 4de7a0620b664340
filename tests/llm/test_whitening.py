"""Whitening against a dense eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from txfraud.llm import whitening


@pytest.mark.parametrize("rank,d", [(7, 7), (6, 6), (3, 8), (1, 4)])
def test_eigenvalues_and_directions(rank, d):
    rng = np.random.default_rng(rank)
    half = rng.normal(size=(d, rank)) * 10.0 ** -np.arange(rank)
    a = half @ half.T
    values, directions = whitening.eigen(a)
    assert len(values) == rank
    assert values == pytest.approx(np.linalg.eigvalsh(a)[::-1][:rank], rel=1e-9, abs=1e-15)
    assert directions @ directions.T == pytest.approx(np.eye(rank), abs=1e-9)
    assert a @ directions.T == pytest.approx(directions.T * values, abs=1e-12)


def test_matrix_without_variance():
    values, directions = whitening.eigen(np.zeros((3, 3)))
    assert values.shape == (0,) and directions.shape == (0, 3)


@pytest.fixture(scope="module")
def vectors(spark):
    """Invented vectors with copies, and odd ones: null, empty, short, or with an entry that is no number."""
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))).round(2).tolist()
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0], [float("nan"), 0.0, 0.0, 0.0, 0.0], [float("-inf"), 0.0, 0.0, 0.0, 0.0], [1e30] * 5]
    rows = [(i, v, 1.0) for i, v in enumerate(good + good[:1] * 40 + odd)]
    return spark.createDataFrame(rows, "vec_id long, vector array<double>, whitened double").repartition(4)


def test_coordinates_equal_a_dense_solution(vectors):
    table = vectors.select("vec_id", "vector", whitening.on_grid("vector").alias("x"))
    model = whitening.fit(table, "x", components=3)
    rows = table.select("vec_id", "vector", "x", whitening.whiten("x", model).alias("w")).orderBy("vec_id").collect()
    x = np.array([np.floor(np.array(r.vector) * 256) for r in rows[:100]])
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    best = directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = np.array([r.w.whitened for r in rows[:100]])
    assert model.n == len(distinct) == 60
    assert np.abs(got) == pytest.approx(np.abs((x - distinct.mean(0)) @ best), abs=1e-10)
    assert [r.w.deviation for r in rows[:100]] == ((60 * x - distinct.sum(0)) ** 2).sum(1).astype(int).tolist()
    assert model.explained == pytest.approx(values[::-1][:3] / values.sum())
    assert model.identity_error < 1e-12
    assert [r.x for r in rows[100:]] == [None, [], [256], None, None, None, None]
    assert all(r.w is None for r in rows[100:])


def test_nothing_to_learn_from(vectors):
    table = vectors.select(whitening.on_grid("vector").alias("x"))
    for few in (table.limit(0), table.where("x is null"), vectors.where("vec_id = 1").select(whitening.on_grid("vector").alias("x"))):
        model = whitening.fit(few, "x")
        assert len(model.eigenvalues) == 0
        assert all(r.w is None or r.w.whitened == [] for r in table.select(whitening.whiten("x", model).alias("w")).collect())
