"""Streams that read several topics: results do not depend on how topics are cut into files."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logtide.sources.schemas import schema_of
from logtide.sources.sinks import DeltaTable
from logtide.sources.topics import read_table
from logtide.streaming import deadlines, joins, lateness, shoppers
from logtide.streaming.runner import StreamDirs, read_batches
from tests.helpers import rows_of, sql_rows
from tests.test_streaming import land

DAY = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def _dirs() -> StreamDirs:
    return StreamDirs(tempfile.mkdtemp(prefix="logtide-side-"))


def _land_ads(folder: str, table: str, files: list[list[tuple]], first: int = 0) -> None:
    """Files of ``(rec_id, days, ad)``, each a later arrival than the one before."""
    status = "shown" if table == "impressions" else "clicked"
    for i, rows in enumerate(files, first):
        data = {"rec_id": [r[0] for r in rows], "ts": [DAY + dt.timedelta(days=r[1]) for r in rows],
                "ad_key": [r[2] for r in rows], "status": [status] * len(rows)}
        path = os.path.join(folder, f"{table}-{i}.parquet")
        pq.write_table(pa.table(data, pa.schema([("rec_id", pa.int64()), ("ts", pa.timestamp("us", "UTC")),
                                                 ("ad_key", pa.string()), ("status", pa.string())])), path)
        os.utime(path, (1_800_000_000 + 10 * i,) * 2)


# Made-up records: the clicks lie in one file, the impressions of the same days in three.
SHOWN = [[(1, 0, "a")], [(3, 1, "b")], [(5, 9, "c")]]
CLICKS = [[(2, 0, "a"), (4, 1, "b"), (6, 9, "c"), (7, 0, "a")]]


def _statuses(spark, run, limit: int | None, again: bool) -> list[tuple]:
    folder, dirs = tempfile.mkdtemp(prefix="logtide-ads-"), _dirs()
    opts = {"glob": "{table}-*.parquet"} | ({"max_files_per_trigger": limit} if limit else {})
    eager = run is joins.eager_ad_status_run
    _land_ads(folder, "clickthroughs", CLICKS)
    if again:
        # The first run ends before the last impressions have landed.
        _land_ads(folder, "impressions", SHOWN[:2])
        run(spark, folder, dirs, **({} if eager else {"close": False}), **opts)
        _land_ads(folder, "impressions", SHOWN[2:], first=2)
    else:
        _land_ads(folder, "impressions", SHOWN)
    run(spark, folder, dirs, **opts)
    rows = read_batches(spark, dirs.sink, joins.EAGER_OUT) if eager else spark.read.parquet(dirs.sink)
    return rows_of(rows.select("ad_key", "status").where("ad_key <> 'c'" if again else "true"))


@pytest.mark.parametrize("limit, again", [(1, False), (1, True)])
def test_ad_streams_lose_nothing_when_one_topic_runs_ahead(spark, limit, again):
    settled = [("a", "shown/clicked"), ("b", "shown/clicked"), ("c", "shown/clicked")][:2 if again else 3]
    assert _statuses(spark, joins.settled_ad_status_run, limit, again) == settled
    eager = [(ad, status) for ad, _ in settled for status in ("shown/clicked", "shown/not-clicked-yet")]
    assert _statuses(spark, joins.eager_ad_status_run, limit, again) == eager


def test_a_hot_ad_is_joined_in_several_tasks(spark):
    """Made-up records of one ad, one every second for half an hour, each clicked after five seconds."""
    def side(name, first):
        ts = F.timestamp_seconds(F.col("id") + (1_800_000_000 + first))
        return spark.range(1800).select(F.lit("hot").alias(f"{name}_ad_key"), F.col("id").alias(f"{name}_rec_id"), ts.alias(f"{name}_ts"))

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = joins.left_join_in_time(side("imp", 0), side("click", 5), "imp", "click")
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    pairs = sorted((r.imp_rec_id, -1 if r.click_rec_id is None else r.click_rec_id) for r in rows)
    assert pairs == [(i, c) for i in range(1800) for c in (range(max(0, i - 10), i + 1))]
    assert len({r.task for r in rows}) > 4


@pytest.mark.parametrize("order_files, profile_files", [(3, 1), (1, 3)])
def test_orders_meet_the_profile_current_at_their_arrival(spark, sf_small, duck_small, order_files, profile_files):
    folder, dirs = tempfile.mkdtemp(prefix="logtide-feeds-"), _dirs()
    land(sf_small, "order_feed", folder, order_files)
    land(sf_small, "profile_feed", folder, profile_files)
    shoppers.as_of_enrichment_run(spark, folder, read_table(spark, sf_small, "catalog"), dirs.sink, dirs.checkpoint,
                                  glob="{table}-*.parquet", max_files_per_trigger=1)
    got = read_batches(spark, dirs.sink, shoppers.ENRICHED).drop("batch_id")
    assert rows_of(got) == sql_rows(duck_small, shoppers.ORDER_ENRICHMENT_AS_OF_STREAM_SQL, got.columns)


def test_timeout_alerts_over_several_files_and_a_restart(spark, sf_small, duck_small):
    folder, dirs = tempfile.mkdtemp(prefix="logtide-stages-"), _dirs()
    opts = {"glob": "*.parquet", "max_files_per_trigger": 1}
    land(sf_small, "stage_events", folder, 3, only=range(2))
    deadlines.timeout_alerts_run(spark, folder, dirs, **opts)
    before = rows_of(spark.read.parquet(dirs.sink))
    land(sf_small, "stage_events", folder, 3, only=range(2, 3))
    deadlines.timeout_alerts_run(spark, folder, dirs, **opts)
    alerts = spark.read.schema(deadlines.ALERTS).parquet(dirs.sink)
    got = rows_of(alerts)
    assert got == sql_rows(duck_small, deadlines.PAYMENT_TIMEOUT_ALERTS_SQL, alerts.columns)
    assert set(before) < set(got)


@pytest.mark.parametrize("run", [deadlines.timeout_alerts_run, deadlines.timer_alerts_run])
def test_timeout_alerts_in_a_session_with_another_state_store(spark, run):
    """Made-up payments: the first one is never validated, the second one moves the clock."""
    store = "spark.sql.streaming.stateStore.providerClass"
    plain = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    folder, dirs, before = tempfile.mkdtemp(prefix="logtide-store-"), _dirs(), spark.conf.get(store)
    rows = [(1, "pay.requested", DAY, "a", "x"), (2, "pay.requested", DAY + dt.timedelta(seconds=6), "b", "x")]
    (spark.createDataFrame(rows, schema_of("stage_events").fieldNames()).select(
        *[F.col(f.name).cast(f.dataType) for f in schema_of("stage_events")]).write.parquet(f"{folder}/stage_events.parquet"))
    spark.conf.set(store, plain)
    try:
        run(spark, folder, dirs)
        assert spark.conf.get(store) == plain
    finally:
        spark.conf.set(store, before)
    alerts = spark.read.schema(deadlines.ALERTS).parquet(dirs.sink).collect()
    assert [(r.pay_key, r.stage, r.rec_id) for r in alerts] == [("a", "pay.validated", 1)]


def test_delta_table_folds_and_replays(spark):
    def total(rows):
        return rows.groupBy("word").agg(F.sum("n").alias("n"))

    table = DeltaTable(spark, tempfile.mkdtemp(prefix="logtide-deltas-"), "word string, n long", total, fold_every=3)
    assert table.read().count() == 0
    for version in [0, 1, 1, 2, 3, 4, 4, 9, 9, 10]:
        table.commit(spark.createDataFrame([("a", 1), (f"w{version}", version)], "word string, n long"), version)
    assert rows_of(table.read()) == [("a", 7), *sorted((f"w{v}", v) for v in (0, 1, 2, 3, 4, 9, 10))]
    assert rows_of(table.read(below=4)) == [("a", 4), ("w0", 0), ("w1", 1), ("w2", 2), ("w3", 3)]
    # A small change writes its own rows alone.
    assert spark.read.parquet(f"{table.path}/3/versions/version=10").count() == 2


def test_clean_records_can_be_skipped_by_their_time(spark):
    """Made-up records, one without an ad, one delivered twice and one late."""
    folder, dirs = tempfile.mkdtemp(prefix="logtide-clean-"), _dirs()
    kind = spark.conf.get("spark.sql.parquet.outputTimestampType")
    _land_ads(folder, "impressions", [[(1, 3, "a"), (2, 3.5, None), (2, 3.5, None), (3, 1, "a")]])
    lateness.drop_late_run(spark, folder, ["impressions"], dirs, glob="{table}-*.parquet")
    clean = lateness.clean_folder(dirs, "impressions")
    assert rows_of(spark.read.parquet(f"{clean}/*").select("rec_id", "ad_key")) == [(1, "a"), (2, None), (2, None)]
    ranges = [group.column(1).statistics for path in glob.glob(f"{clean}/*/*.parquet")
              for meta in [pq.read_metadata(path)] for group in map(meta.row_group, range(meta.num_row_groups))]
    assert min(r.min for r in ranges) == DAY + dt.timedelta(days=3)
    assert max(r.max for r in ranges) == DAY + dt.timedelta(days=3.5)
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == kind
