"""Streaming scans of a topic folder: plain scan, de-duplicated scan,
bounded drain (backfill) and incremental ingest in bounded bites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtide.operators.scans import keyed_running_sum, range_bucket
from logtide.sources.schemas import schema_of
from logtide.sources.topics import Source, stream_table
from logtide.sources.sinks import read_if_present
from logtide.streaming.frontier import in_step_run
from logtide.streaming.runner import new_stream_dirs, run_available, write_batch


def not_yet_written(batch: DataFrame, sink: str, batch_id: int, keys: tuple[str, ...] = ("rec_id",)) -> DataFrame:
    """One row per record of ``batch`` (by ``keys``) that no earlier batch wrote to ``sink``.

    Only written records in the batch's own ``rec_id`` range are looked at, so
    no list of seen ids has to be kept.
    """
    fields = ", ".join(f"{k} {batch.schema[k].dataType.simpleString()}" for k in keys)
    written = read_if_present(batch.sparkSession, sink, f"{fields}, batch_id long")
    lowest, highest = batch.agg(F.min("rec_id"), F.max("rec_id")).first()
    batch = batch.dropDuplicates(list(keys))
    if written is None or lowest is None:
        return batch
    earlier = written.where((F.col("batch_id") < batch_id) & F.col("rec_id").between(lowest, highest))
    return batch.join(earlier.select(*keys), list(keys), "left_anti")


def copy_writer(stream: DataFrame, sink: str, distinct: bool) -> DataStreamWriter:
    """Writes each batch to a folder of its own, which a replayed batch overwrites."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(not_yet_written(batch, sink, batch_id) if distinct else batch, sink, batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(write)


def scan_run(spark: SparkSession, source: Source, table: str, sink: str, checkpoint: str,
             glob: str | None = None, max_files_per_trigger: int | None = None,
             distinct: bool = False) -> None:
    """Copies the topic's records to a sink of one folder per batch.

    With ``distinct`` a record (``rec_id``) is written once however many
    copies arrive, in whatever batch or run.  Files landing after a run are
    picked up by the next run, which may ask for ``distinct`` where the first
    did not.
    """
    stream = stream_table(spark, source, table, glob, max_files_per_trigger)
    run_available(copy_writer(stream, sink, distinct), checkpoint)


def read_sink(spark: SparkSession, sink: str, table: str) -> DataFrame:
    return spark.read.schema(schema_of(table)).parquet(sink).select(schema_of(table).fieldNames())


def impressions_stream_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions read as a stream and copied unchanged to a file sink."""
    dirs = new_stream_dirs(spark, "impressions-scan")
    scan_run(spark, base_dir, "impressions", dirs.sink, dirs.checkpoint)
    return read_sink(spark, dirs.sink, "impressions")


def impressions_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions with redelivered copies dropped, each record written once."""
    dirs = new_stream_dirs(spark, "impressions-dedup")
    scan_run(spark, base_dir, "impressions", dirs.sink, dirs.checkpoint, distinct=True)
    return read_sink(spark, dirs.sink, "impressions")


def topic_backfill_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded drain of the raw payment topic: every record present at start,
    copies and NULLs included.  The end position is kept in the checkpoint,
    so a later incremental run with it reads only newer files."""
    dirs = new_stream_dirs(spark, "payments-backfill")
    scan_run(spark, base_dir, "payment_records", dirs.sink, dirs.checkpoint)
    return read_sink(spark, dirs.sink, "payment_records")


def incremental_ingest_run(spark: SparkSession, landing_dir: str, target: str,
                           checkpoint: str, max_files_per_trigger: int = 1,
                           glob: str = "*.parquet") -> None:
    """One incremental run: reads only files not read before, in bites of at
    most ``max_files_per_trigger`` files, and appends each new record once.

    ``landing_dir`` may be a glob of folders (``landing/*``) into which new
    arrivals land as files."""
    scan_run(spark, landing_dir, "payment_records", target, checkpoint, glob=glob,
             max_files_per_trigger=max_files_per_trigger, distinct=True)


MERGED_LOG = "log_offset long, topic string, rec_id long, ts timestamp, ad_key string, status string"
#: Records of a merged log that one task puts in order.
ORDERED_ROWS = 250_000


def merged_log_run(spark: SparkSession, source: Source, tables: list[str], log: str, checkpoint: str,
                   **stream_opts) -> None:
    """Appends the records of several topics of the same columns to one log, in arrival order.

    Records get consecutive offsets from 0; of those that arrived together, the topic
    named first comes first.  What has been written is never changed.
    """
    def append(records: DataFrame, number: int, written: int | None) -> int:
        new = not_yet_written(records.withColumnRenamed("topic_name", "topic"), log, number, ("topic", "rec_id"))
        new = new.withColumns({"_all": F.lit(0), "_one": F.lit(1),
                               "_side": F.array_position(F.array(*map(F.lit, tables)), F.col("topic"))}).persist()
        placed = keyed_running_sum(new, ["_all"], ["rec_id", "_side"], "_one",
                                   range_bucket(new, "rec_id", ORDERED_ROWS), "_place")
        placed = placed.withColumn("log_offset", F.col("_place") + ((written or 0) - 1))
        write_batch(placed.drop("_all", "_one", "_side", "_place"), log, number)
        total = (written or 0) + new.count()
        new.unpersist()
        return total

    in_step_run(spark, {t: stream_table(spark, source, t, **stream_opts) for t in tables}, checkpoint, append)
