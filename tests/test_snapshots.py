"""Looking keys up in a snapshot reads the folders of those keys alone."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from logtide.sources.snapshots import look_up, write_snapshot


def _files_read(df) -> int:
    df._jdf.queryExecution().executedPlan().executeCollect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def test_lookup_reads_few_files(spark):
    path = tempfile.mkdtemp(prefix="logtide-snapshot-")
    write_snapshot(spark.range(20_000).withColumn("name", F.concat(F.lit("n"), "id")), path, "id", folders=100)
    wanted = [0, 7, 19_999, 20_000, -5, None, *range(500, 515)]
    got = look_up(spark, path, "id", wanted, folders=100)
    assert sorted(map(tuple, got.collect())) == sorted((i, f"n{i}") for i in wanted if i is not None and 0 <= i < 20_000)
    assert look_up(spark, path, "id", [], folders=100).count() == 0
    ten = look_up(spark, path, "id", list(range(10)), folders=100)
    assert ten.count() == 10
    assert 0 < _files_read(ten) <= 10 < _files_read(spark.read.parquet(path))


def test_text_keys(spark):
    path = tempfile.mkdtemp(prefix="logtide-snapshot-")
    write_snapshot(spark.createDataFrame([("a", 1), ("A", 2), ("", 3), (None, 4)], "k string, n int"), path, "k", folders=7)
    assert sorted(r.n for r in look_up(spark, path, "k", ["a", "", "b"], folders=7).collect()) == [1, 3]
