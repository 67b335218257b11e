"""Dropping late records exactly, per record, on a stream.

A record is late when its event time is more than the retention before the
greatest event time among records that arrived earlier (smaller ``rec_id``),
on any of the given topics.  A stream's watermark only moves between
micro-batches, so this step computes the rule itself, step by step:

* topics are read side by side (:mod:`logtide.streaming.frontier`), so one that runs
  ahead does not make records of another look late;
* the greatest event time of all earlier steps is kept with their progress
  (replaying a step reads the same value);
* inside a step the running maximum over rec_id order is a skew-free scan:
  rec_id ranges are scanned in parallel and stitched with the maxima of the
  earlier ranges (the same layout as :mod:`logtide.operators.scans`).

Records that are not late land, per topic and step, in a clean folder from which
the joins read them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logtide.operators.scans import range_bucket
from logtide.sources.topics import Source, stream_table
from logtide.streaming.frontier import in_step_run
from logtide.streaming.runner import StreamDirs, times_with_ranges, topic_with_control

RETENTION_SECONDS = 24 * 3600

#: Called with a step's number and the clock before and after it.
AfterStep = Callable[[int, int | None, int], None]


def clean_folder(dirs: StreamDirs, table: str) -> str:
    return f"{dirs.root}/clean/{table}"


def with_clock(records: DataFrame, earlier_max: int | None, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """``records`` with ``clock_us``: the greatest event time, in microseconds, among the
    records that arrived before (NULL for the first), those before all these included."""
    b = (records.withColumn("_us", F.unix_micros("ts"))
         .withColumn("_b", range_bucket(records, "rec_id", rows_per_bucket)))
    per_bucket = b.groupBy("_b").agg(F.max("_us").alias("_bmax"))
    prior = per_bucket.select("_b", F.max("_bmax").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    within = Window.partitionBy("_b").orderBy("rec_id").rangeBetween(Window.unboundedPreceding, -1)
    clock = F.greatest(F.lit(earlier_max).cast("long"), F.col("_prior"), F.col("_within"))
    return (b.withColumn("_within", F.max("_us").over(within)).join(prior, "_b")
            .withColumn("clock_us", clock).drop("_us", "_b", "_prior", "_within"))


def _late_flags(records: DataFrame, earlier_max: int | None, retention_seconds: int,
                rows_per_bucket: int) -> DataFrame:
    late = F.unix_micros("ts") < F.col("clock_us") - F.lit(retention_seconds * 1_000_000)
    return (with_clock(records, earlier_max, rows_per_bucket)
            .withColumn("_late", F.coalesce(late, F.lit(False))).drop("clock_us"))


def latest(earlier_max: int | None, records: DataFrame) -> int | None:
    """The clock after ``records``."""
    top = records.agg(F.max(F.unix_micros("ts"))).first()[0]
    return max((v for v in (earlier_max, top) if v is not None), default=None)


def drop_late_run(spark: SparkSession, source: Source, tables: list[str], dirs: StreamDirs,
                  retention_seconds: int = RETENTION_SECONDS,
                  rows_per_bucket: int = 2_000_000, then: AfterStep | None = None, **stream_opts) -> None:
    """Streams ``tables`` (with their control folders), drops late records and
    lands the rest under :func:`clean_folder` per table and step.  ``then`` goes on from there."""
    def clean(records: DataFrame, number: int, earlier_max: int | None) -> int | None:
        flagged = _late_flags(records, earlier_max, retention_seconds, rows_per_bucket).persist()
        # Later steps read the clean records of their own time alone.
        with times_with_ranges(flagged.sparkSession):
            for t in tables:
                (flagged.where((F.col("topic_name") == t) & ~F.col("_late")).drop("topic_name", "_late")
                 .write.mode("overwrite").parquet(f"{clean_folder(dirs, t)}/b{number:012d}"))
        flagged.unpersist()
        now = latest(earlier_max, records)
        if then is not None and now is not None:
            then(number, earlier_max, now)
        return now

    in_step_run(spark, {t: topic_with_control(spark, source, t, dirs, **stream_opts) for t in tables},
                f"{dirs.root}/arrivals", clean)


def clean_stream(spark: SparkSession, dirs: StreamDirs, table: str) -> DataFrame:
    """The clean records of ``table`` as a stream (every batch folder)."""
    return stream_table(spark, f"{clean_folder(dirs, table)}/*", table, "*.parquet")


def without_late(frames: dict[str, DataFrame], retention_seconds: int = RETENTION_SECONDS,
                 rows_per_bucket: int = 2_000_000) -> dict[str, DataFrame]:
    """Batch form of the rule: the same tables with late records removed.

    The tables share one arrival clock (``rec_id``); each keeps its schema.
    """
    names = list(frames)
    union = None
    for n in names:
        part = frames[n].select("rec_id", "ts").withColumn("_table", F.lit(n))
        union = part if union is None else union.unionByName(part)
    flags = (_late_flags(union, None, retention_seconds, rows_per_bucket)
             .where(F.col("_late")).select("_table", "rec_id").distinct())
    return {n: frames[n].join(flags.where(F.col("_table") == n).drop("_table"), "rec_id",
                              "left_anti") for n in names}
