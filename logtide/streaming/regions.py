"""Streaming users-per-region jobs.

Each user's last record is kept in a table that each batch adds its own users to.  A record changes the
user's region from old to new (a rewrite of the same value, a delete of an
absent user, a copy or a replayed record changes nothing); changes become
-1/+1 steps per region.  Every batch runs the same skew-safe operators as the
batch jobs, so a user that never stops updating is spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtide.functions.records import long_to_be_bytes
from logtide.operators.scans import range_bucket
from logtide.operators.tables import count_deltas, latest_by_key, running_counts, table_changes
from logtide.plans.regions import LARGE_REGION_MIN_USERS, keyed_updates
from logtide.sources.sinks import DeltaTable
from logtide.sources.topics import Source, stream_table
from logtide.streaming.runner import (last_per_key, new_stream_dirs, read_batches,
                                      run_available, write_batch)

USERS = "user_name string, region string, rec_id bigint"
COUNTS = "region string, user_count long"


def latest_users(updates: DataFrame) -> DataFrame:
    """Each user's last record; a deleted user stays with a NULL region, so that an old
    copy that arrives later does not bring the user back."""
    return latest_by_key(updates, ["user_name"], ["rec_id"], ["region"]).select("user_name", "region", "rec_id")


def user_table(spark: SparkSession, path: str) -> DeltaTable:
    return DeltaTable(spark, path, USERS, latest_users)


def count_table(spark: SparkSession, path: str) -> DeltaTable:
    return DeltaTable(spark, path, COUNTS, lambda rows: rows.groupBy("region").agg(F.sum("user_count").alias("user_count")))


def _steps(changes: DataFrame) -> DataFrame:
    return count_deltas(changes, "old_region", "new_region", "region", ["rec_id"])


def _added(steps: DataFrame) -> DataFrame:
    return steps.groupBy("region").agg(F.sum("delta").cast("long").alias("user_count"))


def changes_of_batch(batch: DataFrame, users: DataFrame) -> DataFrame:
    """Change events of new records, given each user's last applied record.

    A record not later than that one changes nothing.  The last value of each
    user in the batch joins the records as a first row to compare with.
    """
    last = users.select("user_name", F.col("region").alias("_region"), F.col("rec_id").alias("_last"))
    new = (keyed_updates(batch).select("user_name", "rec_id", "ts", "region").join(last, "user_name", "left")
           .where(F.col("_last").isNull() | (F.col("rec_id") > F.col("_last"))))
    seeds = (new.where(F.col("_last").isNotNull())
             .select("user_name", F.col("_last").alias("rec_id"), F.lit(None).cast("timestamp").alias("ts"),
                     F.col("_region").alias("region"), F.lit(True).alias("_seed")).distinct())
    rows = new.drop("_region", "_last").withColumn("_seed", F.lit(False)).unionByName(seeds)
    changes = table_changes(rows, ["user_name"], ["rec_id"], "region", range_bucket(batch, "rec_id"),
                            "old_region", "new_region")
    return changes.where(~F.col("_seed")).drop("_seed")


def changes_writer(spark: SparkSession, source: Source, checkpoint: str,
                   publish: Callable[[DataFrame, int], None], glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Turns the changelog stream into change events and hands each batch's to ``publish``.

    The users' last values are a table beside the checkpoint, to which the batch is added
    after it is published; a replayed batch starts from the same version.
    """
    users = user_table(spark, f"{checkpoint}-users")

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        known = users.read(below=batch_id, among=batch.select("user_name").distinct())
        changes = changes_of_batch(batch, known).persist()
        try:
            publish(changes, batch_id)
            users.commit(latest_users(keyed_updates(batch)), batch_id)
        finally:
            changes.unpersist()
            batch.unpersist()

    stream = (stream_table(spark, source, "region_updates", glob, max_files_per_trigger)
              .where(F.col("user_name").isNotNull()))
    return stream.writeStream.foreachBatch(step)


def changelog_run(spark: SparkSession, source: Source, sink: str, checkpoint: str,
                  **stream_opts) -> None:
    run_available(changes_writer(spark, source, checkpoint, lambda changes, batch_id: write_batch(
        changes.select("user_name", "rec_id", "old_region", "new_region"), sink, batch_id), **stream_opts), checkpoint)


def region_counts_run(spark: SparkSession, source: Source, sink: str, checkpoint: str,
                      min_users: int | None = None, **stream_opts) -> None:
    """New counts of the regions that each batch touched; with ``min_users`` a
    count below it is published as a tombstone (NULL)."""
    counts = count_table(spark, f"{checkpoint}-counts")

    def publish(changes: DataFrame, batch_id: int) -> None:
        steps = _steps(changes)
        counts.commit(_added(steps), batch_id)
        updates = counts.read(below=batch_id + 1, among=steps.select("region").distinct())
        if min_users is not None:
            updates = updates.withColumn("user_count", F.when(F.col("user_count") >= min_users, F.col("user_count")))
        write_batch(updates, sink, batch_id)

    run_available(changes_writer(spark, source, checkpoint, publish, **stream_opts), checkpoint)


def large_regions_topic_run(spark: SparkSession, source: Source, topic: str, checkpoint: str,
                            min_users: int = LARGE_REGION_MIN_USERS, **stream_opts) -> None:
    """Publishes every count step that leaves a region at ``min_users`` or more, as a
    raw record: the region's UTF-8 bytes and the count in 8 big-endian bytes."""
    counts = count_table(spark, f"{checkpoint}-counts")

    def publish(changes: DataFrame, batch_id: int) -> None:
        deltas = _steps(changes)
        before = counts.read(below=batch_id, among=deltas.select("region").distinct()).withColumnRenamed("user_count", "before")
        steps = running_counts(deltas, "region", "rec_id", range_bucket(changes, "rec_id"), "user_count")
        count = F.col("user_count") + F.coalesce("before", F.lit(0))
        records = (steps.join(before, "region", "left").where(count >= min_users)
                   .select("rec_id", F.encode("region", "UTF-8").alias("rec_key"),
                           long_to_be_bytes(count).alias("rec_value")))
        write_batch(records, topic, batch_id)
        counts.commit(_added(deltas), batch_id)

    run_available(changes_writer(spark, source, checkpoint, publish, **stream_opts), checkpoint)


def table_run(spark: SparkSession, source: Source, table_dir: str, checkpoint: str,
              **stream_opts) -> None:
    """Keeps a latest-region-per-user table: each batch adds its users' last records
    as the version named by the batch id; see :func:`current_users` for reading it."""
    table = user_table(spark, table_dir)
    updates = (stream_table(spark, source, "region_updates", **stream_opts)
               .where(F.col("user_name").isNotNull()))
    writer = updates.writeStream.foreachBatch(
        lambda df, batch_id: table.commit(latest_users(keyed_updates(df)), batch_id))
    run_available(writer, checkpoint)


def current_users(spark: SparkSession, table_dir: str) -> DataFrame:
    """The users of the table that :func:`table_run` keeps, without the deleted ones."""
    return user_table(spark, table_dir).read().where(F.col("region").isNotNull())


def coalesced_run(spark: SparkSession, source: Source, sink: str, checkpoint: str,
                  flush_seconds: int | None = None, **stream_opts):
    """Publishes user-region changes once per flush, each user's changes in the
    flush collapsed to the latest.  With ``flush_seconds`` the query keeps
    running on a processing-time trigger and is returned; without it, what is
    available is flushed once and the call returns when done."""
    def flush(changes: DataFrame, batch_id: int) -> None:
        latest = latest_by_key(changes, ["user_name"], ["rec_id"], ["new_region"])
        write_batch(latest.select("user_name", F.col("new_region").alias("region"), "rec_id"),
                    sink, batch_id)

    writer = changes_writer(spark, source, checkpoint, flush, **stream_opts)
    if flush_seconds:
        return (writer.option("checkpointLocation", checkpoint)
                .trigger(processingTime=f"{flush_seconds} seconds").start())
    run_available(writer, checkpoint)
    return None


# ------------------------------------------------------- jobs on a folder

def user_region_changelog_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """All change events that the changelog stream emitted."""
    dirs = new_stream_dirs(spark, "user-changes")
    changelog_run(spark, base_dir, dirs.sink, dirs.checkpoint)
    return read_batches(spark, dirs.sink, "user_name string, rec_id long, old_region string, "
                                          "new_region string").drop("batch_id")


def region_count_changelog_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final count per region from the streaming count updates (0 when emptied)."""
    dirs = new_stream_dirs(spark, "region-counts")
    region_counts_run(spark, base_dir, dirs.sink, dirs.checkpoint)
    updates = read_batches(spark, dirs.sink, "region string, user_count long")
    return last_per_key(updates, ["region"], ["batch_id"], ["user_count"])


def large_regions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last emitted value per region: its count when at least two, else a tombstone."""
    dirs = new_stream_dirs(spark, "large-regions")
    region_counts_run(spark, base_dir, dirs.sink, dirs.checkpoint,
                      min_users=LARGE_REGION_MIN_USERS)
    updates = read_batches(spark, dirs.sink, "region string, user_count long")
    return last_per_key(updates, ["region"], ["batch_id"], ["user_count"])


def user_region_table_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest-region table maintained from the stream, as last committed."""
    dirs = new_stream_dirs(spark, "user-table")
    table_run(spark, base_dir, dirs.sink, dirs.checkpoint)
    return current_users(spark, dirs.sink)


def coalesced_region_updates_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flushed update feed: per flush and user, the latest change."""
    dirs = new_stream_dirs(spark, "coalesced")
    coalesced_run(spark, base_dir, dirs.sink, dirs.checkpoint)
    return read_batches(spark, dirs.sink, "user_name string, region string, rec_id long")
