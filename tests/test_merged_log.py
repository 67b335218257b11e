"""Two topics merged into one log, whose records one file brings for many tasks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logtide.sources.schemas import schema_of
from logtide.streaming import topics
from logtide.streaming.frontier import in_step_run
from logtide.streaming.runner import read_batches


def _land(spark, folder, table, ids):
    """One file of made-up records."""
    at = dt.datetime(2024, 1, 1)
    rows = [{"rec_id": i, "ts": at, "ad_key": f"ad{i % 7}", "status": None} for i in ids]
    schema = schema_of(table)
    (spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
     .coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet"))


def test_a_batch_of_one_file_is_work_for_several_tasks(spark, tmp_path):
    _land(spark, tmp_path, "impressions", range(400))
    holders = []

    def step(records, number, note):
        holders.append(records.select(F.spark_partition_id()).distinct().count())

    in_step_run(spark, {"impressions": topics.stream_table(spark, str(tmp_path), "impressions")},
                f"{tmp_path}/run", step)
    assert len(holders) == 1 and holders[0] > 1


def test_a_batch_is_cached_once_and_its_copies_are_found_in_place(spark, tmp_path, monkeypatch):
    tables, cached, plans = ["impressions", "clickthroughs"], [], []
    for table, parts in zip(tables, ([range(0, 40, 2), range(40, 80, 2)], [[*range(0, 20, 3), 3], range(20, 80, 3)])):
        for ids in parts:
            _land(spark, tmp_path, table, ids)

    def new_records(records, log, number, keys, find=topics.not_yet_written):
        cached.append(records.storageLevel.useMemory)
        return find(records, log, number, keys)

    def bucket(new, order_col, rows, cut=topics.range_bucket):
        out = cut(new, order_col, rows)
        plans.append(new._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(topics, "not_yet_written", new_records)
    monkeypatch.setattr(topics, "range_bucket", bucket)
    topics.merged_log_run(spark, str(tmp_path), tables, f"{tmp_path}/log", f"{tmp_path}/checkpoint",
                          max_files_per_trigger=1)
    # The third step takes what is left in the held folder and has no batch.
    assert cached == [False, False, True]
    assert ["ENSURE_REQUIREMENTS" in plan for plan in plans[:2]] == [False, False]


def test_merged_log_has_every_record_once_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topics, "ORDERED_ROWS", 30)
    tables = ["impressions", "clickthroughs"]

    def run():
        topics.merged_log_run(spark, str(tmp_path), tables, f"{tmp_path}/log", f"{tmp_path}/checkpoint",
                              max_files_per_trigger=1)

    _land(spark, tmp_path, "impressions", [*range(0, 200, 2), 4, 4])
    _land(spark, tmp_path, "clickthroughs", range(0, 390, 3))
    run()
    _land(spark, tmp_path, "impressions", [198, *range(390, 600, 2)])
    run()
    log = read_batches(spark, f"{tmp_path}/log", topics.MERGED_LOG).orderBy("log_offset").collect()
    ids = {"impressions": [*range(0, 200, 2), *range(390, 600, 2)], "clickthroughs": range(0, 390, 3)}
    want = sorted((i, tables.index(t), t) for t in tables for i in ids[t])
    assert [(r.log_offset, r.rec_id, r.topic) for r in log] == [(n, i, t) for n, (i, _, t) in enumerate(want)]
