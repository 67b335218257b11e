"""Nearest neighbours against a full product."""

from __future__ import annotations

import numpy as np
import pytest

from logtide.llm.nearest_vectors import CrossPolytope, hadamard, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def lists(found) -> dict[int, list[int]]:
    out: dict[int, list[int]] = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_rotation_keeps_lengths_and_probes_start_at_home():
    points = np.random.default_rng(1).normal(size=(50, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    assert np.allclose(np.linalg.norm(hadamard(np.eye(8)), axis=1), 1)
    for hashes in (1, 2):
        index = CrossPolytope(24, hashes)
        order = index.probes(points, 1, 60)
        assert (order[:, 0] == index.bucket(points, 1)).all()
        assert all(len(set(row)) == 60 for row in order.tolist())


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_recall_and_scores(spark, spread):
    rng = np.random.default_rng(3)
    # Made-up vectors around 40 centres: tight groups, or nearly none.
    x = (rng.normal(size=(40, 32))[rng.integers(0, 40, 3000)] + spread * rng.normal(size=(3000, 32))).astype(np.float32)
    x[2000:2900] = x[50]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], SCHEMA).repartition(4)
    found = nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        near = unit @ unit[q]
        near[q] = -9
        want = np.lexsort([np.arange(3000), -np.round(near, 12)])[:5]
        own = [r for r in found if r.query_id == q]
        assert np.allclose([r.score for r in own], near[[r.vec_id for r in own]], atol=1e-12)
        hits += len({r.vec_id for r in own} & set(want.tolist()))
        if q == 50 or 2000 <= q < 2900:
            assert [r.vec_id for r in sorted(own, key=lambda r: r.rank)] == [i for i in (50, *range(2000, 2010)) if i != q][:5]
    assert len(found) == 300 and hits >= 0.9 * 300


def test_odd_and_few_rows(spark):
    odd = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = [(0, [1.0, 0.0], ""), (1, [2.0, 0.0], ""), (1, [2.0, 0.0], ""), (2, [-1.0, 0.0], ""), (3, [0.0, 1.0], ""),
            (None, [1.0, 0.0], ""), (7, [1.0, 0.0, 0.0], "")] + [(10 + i, v, "") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert lists(nearest_vectors(table, table.where("vec_id in (0, 3, 7, 12)"))) == {0: [1, 3, 2], 3: [0, 1, 2]}
    assert lists(nearest_vectors(table.limit(0), table)) == {}
    assert lists(nearest_vectors(table, table.limit(0))) == {}
