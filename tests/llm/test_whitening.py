"""Whitened coordinates against a dense eigen-decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from logtide.llm.whitening import whiten


def test_equals_dense_decomposition(spark):
    rng = np.random.default_rng(8)
    # Made-up vectors far from the origin, with many copies of one, in more dimensions than one pass covers.
    x = np.floor(rng.normal(size=(900, 40)) * np.linspace(90, 30, 40)).astype(np.int64) + 1_000_000
    x[600:] = x[5]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(1000, None, ""), (1001, [], ""), (1002, [None] + [1] * 39, ""), (None, x[7].tolist(), "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>, n string").repartition(4)
    got = sorted((r for r in whiten(table, components=6).collect() if r.vec_id is not None), key=lambda r: r.vec_id)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1][:, :6]
    want = (n * x - sums) / n @ vectors / np.sqrt(values[:6])
    white = np.array([r.whitened for r in got])
    assert [r.vec_id for r in got] == list(range(900))
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-8)
    assert {r.n for r in got} == {n}
    assert [r.deviation for r in got] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(got[0].explained, values[:6] / values.sum())
    assert got[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors, directions", [([[3, 4, 5]], 0), ([[0, 0, 1], [0, 0, 9]], 1), ([[0, 1], [5, 1], [9, 7]], 2)])
def test_fewer_directions_than_components(spark, vectors, directions):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<long>")
    got = whiten(table, components=4).collect()
    assert [len(r.whitened) for r in got] == [directions] * len(vectors)
    assert all(r.identity_error < 1e-9 for r in got)


def test_each_length_is_fitted_by_itself(spark):
    rows = [(i, [i, i * i]) for i in range(9)] + [(10 + i, [i, 1, i * i]) for i in range(5)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<long>")).collect()
    assert {r.vec_id: r.n for r in got} == {**dict.fromkeys(range(9), 9), **dict.fromkeys(range(10, 15), 5)}
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<long>")).count() == 0
