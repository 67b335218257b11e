"""Users per region: the documented example, retraction edge cases and the
skew-safe scans against a plain per-key computation."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from logtide.operators.scans import keyed_fill_forward, keyed_lag, keyed_running_sum, range_bucket
from logtide.plans import regions

T0 = dt.datetime(2026, 11, 1)
MOVES = [("alice", "edn"), ("bob", "edn"), ("james", "edn"), ("chao", "lon"),
         ("dave", "lon"), ("rob", "cardiff"), ("alice", "lon")]


def _updates(spark, pairs):
    rows = [(i, T0 + dt.timedelta(seconds=i), u, r) for i, (u, r) in enumerate(pairs)]
    return spark.createDataFrame(rows, "rec_id bigint, ts timestamp, user_name string, region string")


def test_documented_example(spark):
    df = _updates(spark, MOVES)
    assert sorted(map(tuple, regions.large_regions_of(df).collect())) == [("edn", 2), ("lon", 3)]
    steps = regions.region_count_changelog_of(df, rows_per_bucket=2).orderBy("rec_id", "user_count")
    assert [(r.region, r.user_count) for r in steps.collect()] == [
        ("edn", 1), ("edn", 2), ("edn", 3), ("lon", 1), ("lon", 2), ("cardiff", 1),
        ("edn", 2), ("lon", 3)]


def test_delete_and_tombstones(spark):
    df = _updates(spark, MOVES + [("bob", None)])
    counts = dict(regions.region_user_counts_of(df).collect())
    assert counts == {"edn": 1, "lon": 3, "cardiff": 1}
    assert sorted(map(tuple, regions.large_regions_of(df).collect())) == [("lon", 3)]
    filtered = regions.region_count_filter_changelog_of(df).where(F.col("rec_id") == 7).collect()
    assert [(r.region, r.user_count) for r in filtered] == [("edn", None)]


def test_same_value_again_emits_nothing(spark):
    df = _updates(spark, MOVES + [("james", "edn")])
    assert regions.user_region_changelog_of(df).where(F.col("rec_id") == 7).count() == 0
    assert regions.region_count_changelog_of(df).where(F.col("rec_id") == 7).count() == 0


def test_emptied_region_shows_zero(spark):
    df = _updates(spark, MOVES + [("rob", "lon")])
    last = regions.region_count_changelog_of(df).where(F.col("rec_id") == 7)
    assert sorted(map(tuple, last.select("region", "user_count").collect())) == [
        ("cardiff", 0), ("lon", 4)]


def test_latest_wins_by_arrival_not_event_time(spark):
    rows = [(1, T0 + dt.timedelta(hours=5), "ann", "north"),
            (2, T0, "ann", "south"),          # arrives later with an older event time
            (2, T0, "ann", "south"),          # redelivered copy
            (3, T0, None, "north")]           # no key: ignored
    df = spark.createDataFrame(rows, "rec_id bigint, ts timestamp, user_name string, region string")
    got = regions.latest_user_region_of(df).collect()
    assert [(r.user_name, r.region, r.rec_id) for r in got] == [("ann", "south", 2)]


def test_changelog_rebuilds_table(spark, sf_tiny):
    from logtide.sources.topics import read_table
    updates = read_table(spark, sf_tiny, "region_updates")
    changes = regions.user_region_changelog_of(updates, rows_per_bucket=50).collect()
    table = {}
    for r in sorted(changes, key=lambda r: r.rec_id):
        assert table.get(r.user_name) == r.old_region
        if r.new_region is None:
            table.pop(r.user_name, None)
        else:
            table[r.user_name] = r.new_region
    latest = {r.user_name: r.region for r in regions.latest_user_region_of(updates).collect()}
    assert table == latest


def test_bucketed_scans_equal_plain_scans(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 9)}"
        rows.append((key, i * 3 + rnd.randint(0, 2), rnd.choice([1, -1, 2]),
                     rnd.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "k string, o bigint, v int, s string")
    bucket = range_bucket(df, "o", rows_per_bucket=17)
    sums = {(r.k, r.o): r.acc for r in
            keyed_running_sum(df, ["k"], ["o"], "v", bucket, "acc").collect()}
    lags = {(r.k, r.o): r.prev for r in keyed_lag(df, ["k"], ["o"], "s", bucket, "prev").collect()}
    acc, prev = {}, {}
    for k, o, v, s in sorted(rows, key=lambda r: r[1]):
        acc[k] = acc.get(k, 0) + v
        assert sums[(k, o)] == acc[k]
        assert lags[(k, o)] == prev.get(k)
        prev[k] = s


def test_bucketed_fill_forward_equals_plain_scan(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(500):
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 5)}"
        sets = rnd.random() < 0.2
        # a set row carries a struct, possibly around a NULL (a delete)
        value = (rnd.choice(["x", "y", None]),) if sets else None
        rows.append((key, i * 2 + 1, value))
    df = spark.createDataFrame(rows, "k string, o bigint, v struct<p:string>")
    bucket = range_bucket(df, "o", rows_per_bucket=13)
    got = {(r.k, r.o): (tuple(r.f) if r.f is not None else None)
           for r in keyed_fill_forward(df, ["k"], ["o"], "v", bucket, "f").collect()}
    seen = {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        if v is not None:
            seen[k] = v
        assert got[(k, o)] == seen.get(k)


def test_hot_key_is_spread_over_tasks(spark):
    # one key holds a third of the rows
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("k"),
        (F.col("id") * 7).alias("o"), F.lit(1).alias("v"))
    bucket = range_bucket(df, "o", rows_per_bucket=1_000)
    out = keyed_running_sum(df, ["k"], ["o"], "v", bucket, "acc")
    spread = (out.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p"))
              .distinct().count())
    assert spread > 1
    top = out.where(F.col("k") == "hot").agg(F.max("acc")).first()[0]
    assert top == n // 3


def test_versioned_merge_replays_cleanly(spark):
    import tempfile
    from logtide.sources.sinks import VersionedTable
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="logtide-table-"))
    first = _updates(spark, MOVES)
    regions.merge_into_table(table, first, 0)
    later = spark.createDataFrame(
        [(10, T0, "bob", None), (11, T0, "zoe", "lon"), (3, T0, "alice", "edn")],
        "rec_id bigint, ts timestamp, user_name string, region string")
    once = sorted(map(tuple, regions.merge_into_table(table, later, 1).collect()))
    again = sorted(map(tuple, regions.merge_into_table(table, later, 1).collect()))
    assert once == again
    # a record older than the applied one changes nothing; a delete removes the user
    assert ("alice", "lon", 6) in once and all(r[0] != "bob" for r in once)
    assert ("zoe", "lon", 11) in once


def test_buckets_hold_alike_many_rows(spark):
    """Ids in clusters, as partition and offset give them, and one far-off value."""
    clusters = spark.range(40_000).selectExpr("shiftleft(id % 4, 51) + id div 4 AS o")
    ids = clusters.unionByName(spark.createDataFrame([(2 ** 62,), (None,)], "o long"))
    cut = ids.withColumn("b", range_bucket(ids, "o", rows_per_bucket=1_000))
    sizes = cut.groupBy("b").agg(F.count("*").alias("n"), F.min("o").alias("lo"), F.max("o").alias("hi")).orderBy("b").collect()
    assert max(r.n for r in sizes) <= 2_000 and 40 <= len(sizes) <= 60
    assert all(a.hi < b.lo for a, b in zip(sizes, sizes[1:]))
