"""Vector links against a full product, components, and the whole pipeline."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtide.llm import embedding_dedup
from logtide.llm.grouping import components


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys([7, 9, *range(200, 260)], 7)}


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 40)
    monkeypatch.setattr(embedding_dedup, "HOME_ROWS", 40)
    monkeypatch.setattr(embedding_dedup, "VISITOR_ROWS", 60)
    monkeypatch.setattr(embedding_dedup, "HELD_PAIRS", 500)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    base[100:200] = base[:100] + 0.25 * rng.normal(size=(100, 16))
    base[200:230] = base[5]
    unit = base.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = (near.sum(axis=1) - 1).tolist()
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(base)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links string")
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(table).collect()}
    assert [got[i].n_links for i in range(300)] == want
    roots = list(range(300))
    for _ in range(300):
        roots = [min(roots[j] for j in np.flatnonzero(near[i])) for i in range(300)]
    assert [got[i].component_id for i in range(300)] == roots
    assert [got[i].kept for i in range(300)] == [i == root for i, root in enumerate(roots)]
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, [1.0, float(i), 0.5, 2.0]) for i in range(6)] + [(10, [1.0, 0.0, 0.1]), (11, [1.0, 0.1, 0.0]), (11, [1.0, 0.1, 0.0]),
                                                                 (12, [0.0, 1.0, 0.0]), (None, [1.0, 0.0, 0.1])]
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: r.component_id for r in got if (r.vec_id or 0) >= 10} == {10: 10, 11: 10, 12: 12}


def uneven_vectors(count: int = 1500, size: int = 256) -> np.ndarray:
    """Made-up vectors that vary in a few directions much more than in the others."""
    rng = np.random.default_rng(4)
    return (rng.normal(size=(count, size)) / np.arange(1, size + 1)).astype(np.float32)


def test_links_across_cells_with_uneven_variance(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 100)
    vectors = uneven_vectors()
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_vectors(table).collect()}
    assert [got[i] for i in range(len(vectors))] == want.tolist()


def test_pipeline_runs_and_keeps_columns(spark, sf_tiny):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_tiny)
        assert docs.columns == columns
    assert 0.5 * before < docs.count() < before
    packed = pipeline.run(spark, sf_tiny)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_pipeline_stages_with_odd_rows_and_clashing_columns(spark, docs, no_docs, sf_tiny):
    pipeline = pytest.importorskip("corpus_pipeline")
    for name in ("n_lines", "left", "n_words", "runs", "tokens", "kept", "unwanted"):
        docs, no_docs = (table.withColumn(name, F.lit("x")) for table in (docs, no_docs))
    columns = docs.columns
    for name, stage in pipeline.STAGES[1:-1]:
        assert stage(spark, no_docs, sf_tiny).count() == 0
        docs = stage(spark, docs, sf_tiny)
        assert docs.columns == columns and docs.where("left <> 'x' or runs <> 'x'").count() == 0, name


def test_vectors_that_visit_many_cells_are_placed_in_small_batches(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PLACED_ROWS", 1000)
    rng = np.random.default_rng(3)
    vectors, centres = rng.normal(size=(2000, 8)), embedding_dedup.fit_centres(rng.normal(size=(500, 8)), 50)
    batch = pa.record_batch([pa.array(range(2000)), pa.array([1] * 2000), pa.array(list(vectors))],
                            names=["vec_id", "copies", "embedding"])
    placed = list(embedding_dedup.placed_batches([batch], centres, 2.0))
    assert max(b.num_rows for b in placed) <= 1000
    homes = [i for b in placed for i, home in zip(b["vec_id"].to_pylist(), b["home"].to_pylist()) if home]
    assert sorted(homes) == list(range(2000)) and sum(b.num_rows for b in placed) > 20_000
