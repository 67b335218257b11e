"""Working folders and the command line."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from logtide.jobs import JOBS, main
from logtide.session import new_work_dir, work_root
from tests.helpers import rows_of


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir()


def test_command_line_writes_a_job_result(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="logtide-cli-") + "/large_regions"
    assert main(["large_regions", sf_tiny, out]) == 0
    written = spark.read.parquet(out)
    assert sorted(written.collect()) == sorted(JOBS["large_regions"](spark, sf_tiny).collect())
    assert main(["no_such_job", sf_tiny, out]) == 2


def test_a_stream_job_goes_on_from_its_work_folder(spark, sf_tiny):
    base = tempfile.mkdtemp(prefix="logtide-resume-")
    os.makedirs(f"{base}/word_feed.parquet")
    feed = pq.read_table(f"{sf_tiny}/word_feed.parquet").sort_by("rec_id")
    half = feed.num_rows // 2
    for i, part in enumerate((feed.slice(0, half), feed.slice(half))):
        pq.write_table(part, f"{base}/word_feed.parquet/part-{i}.parquet")
        assert main(["running_word_count_stream", base, f"{base}/out", f"{base}/work"]) == 0
    batches = [f for f in os.listdir(f"{base}/work/running-words/sink") if f.startswith("batch_id=")]
    assert len(batches) == 2
    written = spark.read.parquet(f"{base}/out")
    assert rows_of(written) == rows_of(JOBS["running_word_count"](spark, base).select(written.columns))
