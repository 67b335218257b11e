"""Streaming word jobs: running count, totals in update
form, and the two-branch case fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.plans.words import fanout_branches_of, running_count_of
from logtide.sources.sinks import DeltaTable
from logtide.sources.topics import Source, stream_table
from logtide.streaming.runner import (new_stream_dirs, read_batches, run_available,
                                      write_batch, last_per_key)
from logtide.streaming.topics import not_yet_written

RUNNING_OUT = "rec_id long, word string, running_count long"


def total_table(spark: SparkSession, path: str) -> DeltaTable:
    return DeltaTable(spark, path, "word string, total long",
                      lambda rows: rows.groupBy("word").agg(F.sum("total").alias("total")))


def running_count_run(spark: SparkSession, source: Source, sink: str, checkpoint: str,
                      glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Running word count, one output per record, going on from earlier batches.

    A table beside the checkpoint holds the words' totals.  A batch counts its own
    records with the skew-safe scan and adds the totals of its own words.
    A record that arrives after later ones is counted when it arrives.
    """
    totals = total_table(spark, f"{checkpoint}-totals")

    def count(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            before = totals.read(below=batch_id, among=batch.select("word").distinct())
            new = not_yet_written(batch, sink, batch_id)
            counted = running_count_of(new, ["word"]).join(before, "word", "left")
            write_batch(counted.select("rec_id", "word", (F.col("running_count") + F.coalesce(
                "total", F.lit(0))).alias("running_count")), sink, batch_id)
            totals.commit(new.groupBy("word").agg(F.count("*").alias("total")), batch_id)
        finally:
            batch.unpersist()

    words = (stream_table(spark, source, "word_feed", glob, max_files_per_trigger)
             .where(F.col("word").isNotNull()).select("rec_id", "word"))
    run_available(words.writeStream.foreachBatch(count), checkpoint)


def totals_run(spark: SparkSession, source: Source, sink: str, checkpoint: str,
               glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """After each batch, the new total of every word the batch touched.

    Beside the checkpoint lie the words' totals and the ids of counted records.  A batch
    looks only at the ids in its own range, so no list of all ids is held in memory.
    """
    totals, counted = total_table(spark, f"{checkpoint}-totals"), f"{checkpoint}-counted"

    def count(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new = not_yet_written(batch, counted, batch_id).persist()
        try:
            write_batch(new.select("rec_id"), counted, batch_id)
            totals.commit(new.groupBy("word").agg(F.count("*").alias("total")), batch_id)
            write_batch(totals.read(below=batch_id + 1, among=new.select("word").distinct()), sink, batch_id)
        finally:
            new.unpersist()
            batch.unpersist()

    words = (stream_table(spark, source, "word_feed", glob, max_files_per_trigger)
             .where(F.col("word").isNotNull()).select("rec_id", "word"))
    run_available(words.writeStream.foreachBatch(count), checkpoint)


def fanout_run(spark: SparkSession, source: Source, upper_sink: str, lower_sink: str,
               checkpoint: str, glob: str | None = None,
               max_files_per_trigger: int | None = None) -> None:
    """One read of the word stream feeding an upper-case and a lower-case sink.

    Each batch is persisted once and written to both sinks into folders named
    by batch id, so a retried batch overwrites what it wrote before.
    """
    recs = stream_table(spark, source, "word_feed", glob, max_files_per_trigger)

    def both(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            upper, lower = fanout_branches_of(not_yet_written(batch, upper_sink, batch_id))
            write_batch(upper, upper_sink, batch_id)
            write_batch(lower, lower_sink, batch_id)
        finally:
            batch.unpersist()

    run_available(recs.writeStream.foreachBatch(both), checkpoint)


def running_word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word count on the word stream, read back from its sink."""
    dirs = new_stream_dirs(spark, "running-words")
    running_count_run(spark, base_dir, dirs.sink, dirs.checkpoint)
    return read_batches(spark, dirs.sink, RUNNING_OUT).drop("batch_id")


def word_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last emitted total per word from the update feed."""
    dirs = new_stream_dirs(spark, "word-totals")
    totals_run(spark, base_dir, dirs.sink, dirs.checkpoint)
    updates = read_batches(spark, dirs.sink, "word string, total long")
    return last_per_key(updates, ["word"], ["batch_id"], ["total"])


def fanout_case_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union of the upper-case and lower-case sinks of the streaming fan-out."""
    dirs = new_stream_dirs(spark, "fanout-stream")
    fanout_run(spark, base_dir, f"{dirs.sink}/upper", f"{dirs.sink}/lower", dirs.checkpoint)
    schema = "branch string, rec_id long, value string"
    return (read_batches(spark, f"{dirs.sink}/upper", schema)
            .unionByName(read_batches(spark, f"{dirs.sink}/lower", schema))
            .drop("batch_id"))
