"""Streaming jobs equal their batch forms when the input arrives in several
files (several micro-batches) and when a run stops and a later run resumes
from the checkpoint with files that landed in between."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logtide.plans import ads, payment_records, payment_sla, regions, shoppers, words
from logtide.sources.kafka import as_topic_records
from logtide.sources.sinks import VersionedTable
from logtide.sources.topics import read_table
from logtide.streaming import joins, lateness, records, topics
from logtide.streaming import regions as sregions
from logtide.streaming import words as swords
from logtide.streaming.runner import StreamDirs, last_per_key, read_batches
from tests.helpers import rows_of


def _folder(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"logtide-{prefix}-")


def _stamp(path: str, i: int) -> None:
    """File streams take files in modification-time order (millisecond
    resolution), so each arrival gets its own, later time."""
    t = 1_800_000_000 + 10 * i
    os.utime(path, (t, t))


def land(src_dir: str, table: str, dest: str, parts: int, only: range | None = None) -> None:
    """Writes ``table`` into ``dest`` as ``parts`` files in rec_id order."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by("rec_id")
    n = t.num_rows
    for i in (only if only is not None else range(parts)):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(dest, f"{table}-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), path)
        _stamp(path, i)


def land_together(src_dir: str, tables: list[str], dest: str, parts: int,
                  only: range | None = None) -> None:
    """Writes several topics that share one arrival clock as ``parts`` arrivals:
    arrival i holds every table's records of the i-th rec_id range, so the
    files of one arrival land before any record that arrived later."""
    import pyarrow.compute as pc
    data = {t: pq.read_table(os.path.join(src_dir, f"{t}.parquet")) for t in tables}
    ids = sorted({v for d in data.values() for v in d.column("rec_id").to_pylist()})
    cuts = [ids[len(ids) * i // parts] for i in range(1, parts)]
    bounds = [None, *cuts, None]
    for i in (only if only is not None else range(parts)):
        for t, d in data.items():
            keep = pc.greater_equal(d.column("rec_id"), bounds[i]) if bounds[i] else None
            if bounds[i + 1] is not None:
                below = pc.less(d.column("rec_id"), bounds[i + 1])
                keep = below if keep is None else pc.and_(keep, below)
            part = d.filter(keep) if keep is not None else d
            path = os.path.join(dest, f"{t}-{i:03d}.parquet")
            pq.write_table(part.sort_by("rec_id"), path)
            _stamp(path, i)


@pytest.fixture(scope="module")
def sf(sf_tiny):
    return sf_tiny


def _stream_dirs() -> StreamDirs:
    return StreamDirs(_folder("stream"))


def test_running_count_with_restart(spark, sf):
    src = _folder("words")
    dirs = _stream_dirs()
    land(sf, "word_feed", src, 4, only=range(2))
    swords.running_count_run(spark, src, dirs.sink, dirs.checkpoint, glob="*.parquet",
                             max_files_per_trigger=1)
    land(sf, "word_feed", src, 4, only=range(2, 4))
    swords.running_count_run(spark, src, dirs.sink, dirs.checkpoint, glob="*.parquet",
                             max_files_per_trigger=1)
    swords.running_count_run(spark, src, dirs.sink, dirs.checkpoint, glob="*.parquet")
    got = read_batches(spark, dirs.sink, swords.RUNNING_OUT).drop("batch_id")
    assert rows_of(got) == rows_of(words.running_word_count(spark, sf))


def test_word_totals_and_fanout(spark, sf):
    src = _folder("words2")
    land(sf, "word_feed", src, 3)
    dirs = _stream_dirs()
    swords.totals_run(spark, src, dirs.sink, dirs.checkpoint, glob="*.parquet",
                      max_files_per_trigger=1)
    totals = last_per_key(read_batches(spark, dirs.sink, "word string, total long"),
                          ["word"], ["batch_id"], ["total"])
    assert rows_of(totals) == rows_of(words.word_totals(spark, sf))
    fan = _stream_dirs()
    swords.fanout_run(spark, src, f"{fan.sink}/u", f"{fan.sink}/l", fan.checkpoint,
                      glob="*.parquet", max_files_per_trigger=1)
    schema = "branch string, rec_id long, value string"
    both = read_batches(spark, f"{fan.sink}/u", schema).unionByName(
        read_batches(spark, f"{fan.sink}/l", schema)).drop("batch_id")
    upper, lower = words.fanout_branches_of(read_table(spark, sf, "word_feed"))
    assert rows_of(both) == rows_of(upper.unionByName(lower))


def test_region_streams_equal_batch(spark, sf):
    src = _folder("regions")
    land(sf, "region_updates", src, 4)
    opts = dict(glob="*.parquet", max_files_per_trigger=1)
    ch = _stream_dirs()
    sregions.changelog_run(spark, src, ch.sink, ch.checkpoint, **opts)
    changes = read_batches(spark, ch.sink, "user_name string, rec_id long, old_region string, "
                                           "new_region string").drop("batch_id")
    assert rows_of(changes) == rows_of(regions.user_region_changelog(spark, sf))
    cnt = _stream_dirs()
    sregions.region_counts_run(spark, src, cnt.sink, cnt.checkpoint, **opts)
    final = last_per_key(read_batches(spark, cnt.sink, "region string, user_count long"),
                         ["region"], ["batch_id"], ["user_count"])
    steps = regions.region_count_changelog(spark, sf)
    want = last_per_key(steps, ["region"], ["rec_id"], ["user_count"])
    assert rows_of(final) == rows_of(want)
    tab = _stream_dirs()
    sregions.table_run(spark, src, tab.sink, tab.checkpoint, **opts)
    table = sregions.current_users(spark, tab.sink)
    assert rows_of(table) == rows_of(regions.latest_user_region(spark, sf).drop("ts"))


def test_dedup_scan_and_payment_ingest(spark, sf):
    src = _folder("impressions")
    land(sf, "impressions", src, 3)
    dirs = _stream_dirs()
    topics.scan_run(spark, src, "impressions", dirs.sink, dirs.checkpoint, glob="*.parquet",
                    max_files_per_trigger=1, distinct=True)
    got = topics.read_sink(spark, dirs.sink, "impressions")
    assert rows_of(got) == rows_of(read_table(spark, sf, "impressions").dropDuplicates(["rec_id"]))
    pay = _folder("payments")
    land(sf, "payment_records", pay, 3)
    pd_ = _stream_dirs()
    records.payment_ingest_run(spark, pay, f"{pd_.sink}/ok", f"{pd_.sink}/bad", pd_.checkpoint,
                               glob="*.parquet", max_files_per_trigger=1)
    ok = read_batches(spark, f"{pd_.sink}/ok", "rec_id long, rejected boolean")
    bad = read_batches(spark, f"{pd_.sink}/bad", "rec_id long, rejected boolean")
    batch = payment_records.payment_json_ingest(spark, sf).select("rec_id", "rejected")
    assert rows_of(ok.unionByName(bad).drop("batch_id")) == rows_of(batch)


def test_incremental_ingest_resumes(spark, sf):
    src = _folder("landing")
    dirs = _stream_dirs()
    for i in range(3):
        land(sf, "payment_records", src, 3, only=range(i, i + 1))
        topics.incremental_ingest_run(spark, src, dirs.sink, dirs.checkpoint)
    got = topics.read_sink(spark, dirs.sink, "payment_records")
    want = read_table(spark, sf, "payment_records").dropDuplicates(["rec_id"])
    assert rows_of(got) == rows_of(want)


def _ad_inputs(spark, sf):
    return lateness.without_late({"impressions": read_table(spark, sf, "impressions"),
                                  "clickthroughs": read_table(spark, sf, "clickthroughs")})


def test_settled_and_eager_ad_streams(spark, sf):
    src = _folder("ads")
    land_together(sf, ["impressions", "clickthroughs"], src, 3)
    clean = _ad_inputs(spark, sf)
    dirs = _stream_dirs()
    joins.settled_ad_status_run(spark, src, dirs, glob="{table}-*.parquet",
                                max_files_per_trigger=2)
    got = spark.read.schema("ad_key string, imp_rec_id long, click_rec_id long, "
                            "status string").parquet(dirs.sink)
    assert rows_of(got) == rows_of(ads.ad_status_settled_of(clean["impressions"],
                                                            clean["clickthroughs"]))
    eager = _stream_dirs()
    joins.eager_ad_status_run(spark, src, eager, glob="{table}-*.parquet",
                              max_files_per_trigger=2)
    feed = read_batches(spark, eager.sink, joins.EAGER_OUT).drop("batch_id")
    assert rows_of(feed) == rows_of(ads.ad_status_feed_of(clean["impressions"],
                                                          clean["clickthroughs"]))


def test_payment_sla_stream(spark, sf):
    src = _folder("stages")
    land(sf, "stage_events", src, 3)
    dirs = _stream_dirs()
    joins.payment_paths_run(spark, src, dirs, glob="*.parquet", max_files_per_trigger=1)
    rows = spark.read.schema("pay_key string, path string, " + ", ".join(
        f"{c} long" for c in payment_sla.REC_ID_COLS)).parquet(dirs.sink)
    events = lateness.without_late({"stage_events": read_table(spark, sf, "stage_events")})
    assert rows_of(payment_sla.last_path(rows)) == rows_of(
        payment_sla.payment_sla_paths_of(events["stage_events"]))


def test_late_rule_against_plain_python(spark, sf_small):
    imps = read_table(spark, sf_small, "impressions")
    clicks = read_table(spark, sf_small, "clickthroughs")
    kept = lateness.without_late({"impressions": imps, "clickthroughs": clicks},
                                 rows_per_bucket=40)
    recs = sorted({(r.rec_id, r.ts, t) for t, df in (("i", imps), ("c", clicks))
                   for r in df.select("rec_id", "ts").collect()})
    import datetime as dt
    late, best, i = set(), None, 0
    while i < len(recs):
        j = i
        while j < len(recs) and recs[j][0] == recs[i][0]:
            j += 1
        for rec_id, ts, t in recs[i:j]:
            if best is not None and ts < best - dt.timedelta(hours=24):
                late.add((t, rec_id))
        top = max(ts for _, ts, _ in recs[i:j])
        best = top if best is None else max(best, top)
        i = j
    want_i = {r.rec_id for r in imps.collect()} - {r for t, r in late if t == "i"}
    assert {r.rec_id for r in kept["impressions"].collect()} == want_i
    assert late


def test_enrichment_stream(spark, sf):
    src = _folder("orders")
    t = pq.read_table(os.path.join(sf, "purchase_orders.parquet"))
    pq.write_table(t, os.path.join(src, "purchase_orders-000.parquet"))
    pq.write_table(t.slice(0, 20), os.path.join(src, "purchase_orders-001.parquet"))  # copies
    _stamp(os.path.join(src, "purchase_orders-000.parquet"), 0)
    _stamp(os.path.join(src, "purchase_orders-001.parquet"), 1)
    dirs = _stream_dirs()
    records.enrichment_run(spark, src, sf, dirs.sink, dirs.checkpoint, glob="*.parquet",
                           max_files_per_trigger=1)
    got = spark.read.parquet(dirs.sink)
    assert rows_of(got) == rows_of(shoppers.order_enrichment(spark, sf))


def test_incremental_ingest_stopped_midway(spark, sf):
    src = _folder("landing-stop")
    dirs = _stream_dirs()
    land(sf, "payment_records", src, 6)
    # a run that is stopped after its first bite ...
    first = (topics.copy_writer(topics.stream_table(spark, src, "payment_records", "*.parquet", 1),
                                dirs.sink, distinct=True)
             .option("checkpointLocation", dirs.checkpoint)
             .trigger(processingTime="1 second").start())
    try:
        while not first.recentProgress or first.recentProgress[-1]["numInputRows"] == 0:
            first.awaitTermination(0.5)
    finally:
        first.stop()
    # ... and a rerun that goes on from where it stopped
    topics.incremental_ingest_run(spark, src, dirs.sink, dirs.checkpoint)
    got = topics.read_sink(spark, dirs.sink, "payment_records")
    want = read_table(spark, sf, "payment_records").dropDuplicates(["rec_id"])
    assert rows_of(got) == rows_of(want)


def test_coalesced_updates_on_a_flush_trigger(spark, sf):
    src = _folder("regions-flush")
    land(sf, "region_updates", src, 2)
    dirs = _stream_dirs()
    query = sregions.coalesced_run(spark, src, dirs.sink, dirs.checkpoint, flush_seconds=1,
                                   glob="*.parquet")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    flushed = read_batches(spark, dirs.sink, "user_name string, region string, rec_id long")
    # the last flushed change of each user is the user's last change
    last = last_per_key(flushed, ["user_name"], ["batch_id", "rec_id"], ["region"])
    changes = regions.user_region_changelog(spark, sf)
    want = last_per_key(changes, ["user_name"], ["rec_id"], ["new_region"])
    assert rows_of(last) == rows_of(want)


def test_settled_join_resumes_across_runs(spark, sf):
    src = _folder("ads-restart")
    tables = ["impressions", "clickthroughs"]
    dirs = _stream_dirs()
    opts = dict(glob="{table}-*.parquet", max_files_per_trigger=2)
    land_together(sf, tables, src, 3, only=range(2))
    joins.settled_ad_status_run(spark, src, dirs, close=False, **opts)
    land_together(sf, tables, src, 3, only=range(2, 3))
    joins.settled_ad_status_run(spark, src, dirs, close=True, **opts)
    got = spark.read.schema("ad_key string, imp_rec_id long, click_rec_id long, "
                            "status string").parquet(dirs.sink)
    clean = _ad_inputs(spark, sf)
    assert rows_of(got) == rows_of(ads.ad_status_settled_of(clean["impressions"],
                                                            clean["clickthroughs"]))


@pytest.mark.parametrize("folder", [False, True])
def test_a_topic_is_one_file_or_a_folder(spark, sf, folder):
    base = _folder("layout")
    name = os.path.join(base, "payment_records.parquet")
    table = pq.read_table(os.path.join(sf, "payment_records.parquet"))
    if folder:
        os.mkdir(name)
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), os.path.join(name, "a.parquet"))
    else:
        pq.write_table(table, name)
    dirs = _stream_dirs()
    # a backfill, then incremental runs from where it ended
    topics.scan_run(spark, base, "payment_records", dirs.sink, dirs.checkpoint)
    if folder:
        pq.write_table(table.slice(half), os.path.join(name, "b.parquet"))
        topics.scan_run(spark, base, "payment_records", dirs.sink, dirs.checkpoint, distinct=True)
    got = topics.read_sink(spark, dirs.sink, "payment_records")
    want = read_table(spark, base, "payment_records")
    assert rows_of(got.distinct()) == rows_of(want.distinct())


def _updates(spark, rows):
    stamp = dt.datetime(2026, 11, 1)
    return spark.createDataFrame([(i, stamp, u, r) for i, u, r in rows],
                                 "rec_id long, ts timestamp, user_name string, region string")


def test_an_old_copy_does_not_bring_a_deleted_user_back(spark):
    table = VersionedTable(spark, _folder("tombstones"))
    for version, row in enumerate([(5, "ann", "eu"), (10, "ann", None), (5, "ann", "eu")]):
        left = regions.merge_into_table(table, _updates(spark, [row]), version)
    assert left.count() == 0


def test_a_read_fault_is_no_empty_table(spark, monkeypatch):
    table = VersionedTable(spark, _folder("fault"))
    regions.merge_into_table(table, _updates(spark, [(1, "ann", "eu"), (2, "bob", "us")]), 0)

    def fail(*args, **kwargs):
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr("pyspark.sql.readwriter.DataFrameReader.parquet", fail)
        with pytest.raises(OSError):
            regions.merge_into_table(table, _updates(spark, [(3, "cat", "eu")]), 1)
    assert regions.current_users(table).count() == 2


def test_records_out_of_order_are_counted(spark):
    src, dirs = _folder("order"), _stream_dirs()
    stamp = dt.datetime(2026, 11, 1)
    for i, ids in enumerate([[10], [5, 11, 10]]):
        rows = pa.table({"rec_id": ids, "ts": [stamp] * len(ids), "src_part": pa.array([0] * len(ids), pa.int32()),
                         "word": ["a"] * len(ids)})
        path = os.path.join(src, f"{i}.parquet")
        pq.write_table(rows, path)
        _stamp(path, i)
        swords.running_count_run(spark, src, dirs.sink, dirs.checkpoint, glob="*.parquet")
    got = read_batches(spark, dirs.sink, swords.RUNNING_OUT).drop("batch_id")
    assert rows_of(got) == [(10, "a", 1), (11, "a", 3), (5, "a", 2)]


def test_a_record_as_old_as_the_retention_is_joined(spark):
    src, dirs = _folder("edge"), _stream_dirs()
    now = dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc)
    day, tick = dt.timedelta(hours=24), dt.timedelta(microseconds=1)
    arrivals = [[(1, now, "new")], [(2, now - day, "edge"), (3, now - day - tick, "late")]]
    for i, rows in enumerate(arrivals):
        for table, status, shown in (("impressions", "shown", rows), ("clickthroughs", "clicked", [])):
            data = pa.table({"rec_id": pa.array([r[0] for r in shown], pa.int64()),
                             "ts": pa.array([r[1] for r in shown], pa.timestamp("us", "UTC")),
                             "ad_key": pa.array([r[2] for r in shown], pa.string()),
                             "status": pa.array([status] * len(shown), pa.string())})
            path = os.path.join(src, f"{table}-{i}.parquet")
            pq.write_table(data, path)
            _stamp(path, i)
        joins.settled_ad_status_run(spark, src, dirs, close=i == 1, glob="{table}-*.parquet")
    got = spark.read.schema("ad_key string, imp_rec_id long, click_rec_id long, status string").parquet(dirs.sink)
    assert {r.ad_key for r in got.collect()} == {"new", "edge"}
    assert spark.conf.get("spark.sql.streaming.multipleWatermarkPolicy") == "min"


def test_large_regions_topic_equals_the_feed(spark, sf):
    src, dirs = _folder("topic"), _stream_dirs()
    for part in range(2):
        land(sf, "region_updates", src, 2, only=range(part, part + 1))
        sregions.large_regions_topic_run(spark, src, dirs.sink, dirs.checkpoint, glob="*.parquet")
    records = read_batches(spark, dirs.sink, "rec_id long, rec_key binary, rec_value binary")
    got = sorted((r.rec_id, bytes(r.rec_key).decode(), int.from_bytes(r.rec_value, "big")) for r in records.collect())
    want = sorted((r.rec_id, r.region, r.user_count) for r in regions.large_regions_feed(spark, sf).collect())
    assert got == want


def test_payments_arrive_as_a_stream_of_kafka_records(spark, sf):
    """A file stream given Kafka's columns stands in for the broker."""
    raw = topics.stream_table(spark, sf, "payment_records")
    kafka = raw.selectExpr("rec_key key", "rec_value value", "'payments' topic", "topic_part partition",
                           "rec_id offset", "ts timestamp")
    out = _folder("kafka-payments")
    records.payment_ingest_run(spark, {"payment_records": as_topic_records(kafka)}, f"{out}/ok", f"{out}/bad",
                               f"{out}/checkpoint")
    got = [read_batches(spark, f"{out}/{part}", "rec_id long, rejected boolean").drop("batch_id") for part in ("ok", "bad")]
    assert rows_of(got[0].unionByName(got[1])) == rows_of(
        payment_records.payment_json_ingest(spark, sf).select("rec_id", "rejected"))


def test_live_ad_feed_over_two_runs(spark, sf):
    """A click that arrives in a later run meets the impression seen before; a copy
    gives nothing, and a record with a smaller id than its match still pairs with it."""
    dirs, src = _stream_dirs(), _folder("live-ads")
    at = dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc)
    runs = [{"impressions": [(5, at, "a")], "clickthroughs": []},
            {"impressions": [(5, at, "a")], "clickthroughs": [(3, at + dt.timedelta(seconds=5), "a"), (9, at, "b")]}]
    for i, arrived in enumerate(runs):
        for table, rows in arrived.items():
            status = "shown" if table == "impressions" else "clicked"
            data = pa.table({"rec_id": pa.array([r[0] for r in rows], pa.int64()),
                             "ts": pa.array([r[1] for r in rows], pa.timestamp("us", "UTC")),
                             "ad_key": pa.array([r[2] for r in rows], pa.string()),
                             "status": pa.array([status] * len(rows), pa.string())})
            pq.write_table(data, os.path.join(src, f"{table}-{i}.parquet"))
            _stamp(os.path.join(src, f"{table}-{i}.parquet"), i)
        joins.eager_ad_status_run(spark, src, dirs, glob="{table}-*.parquet")
    got = read_batches(spark, dirs.sink, joins.EAGER_OUT).drop("batch_id")
    assert set(map(tuple, got.collect())) == {("a", 5, None, "shown/not-clicked-yet", 5),
                                              ("a", 5, 3, "shown/clicked", 3), ("b", None, 9, "null/clicked", 9)}
