"""Reading several topics side by side in the order in which their records arrived.

``rec_id`` orders records across topics, but a stream reads each topic in bites of its
own, so one topic may run far ahead of another.  A batch therefore hands on only the
records up to the position that every topic has reached.  The others are held back in a
folder and follow when the slower topics have caught up, or when all there is has been read.
What a consumer sees then does not depend on how the topics were cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from logtide.sources.sinks import read_if_present
from logtide.streaming.runner import read_batches, run_available, write_batch

#: ``number`` rises from step to step; ``seen`` is the last position read of every topic.
PROGRESS = "number long, position long, seen map<string,long>, note long"
NOTHING = -2 ** 63

#: Takes the records of a step (with their ``topic``), the step's number and the note that the
#: step before it returned.  It may run again with the same number and must then write the same.
Step = Callable[[DataFrame, int, int | None], int | None]


def _before(spark: SparkSession, folder: str, number: int | None = None) -> Row | None:
    """Progress after the last step before ``number``, or after the last one of all."""
    for near in () if number is None else (number - 1, number - 2):
        rows = read_if_present(spark, f"{folder}/{near}", PROGRESS)
        if rows is not None:
            return rows.first()
    rows = read_if_present(spark, f"{folder}/*", PROGRESS)
    if rows is None:
        return None
    return (rows if number is None else rows.where(F.col("number") < number)).orderBy(F.desc("number")).first()


@contextmanager
def _cached(records: DataFrame) -> Iterator[DataFrame]:
    records = records.persist()
    try:
        yield records
    finally:
        records.unpersist()


def in_step_run(spark: SparkSession, streams: Mapping[str, DataFrame], root: str, step: Step) -> None:
    """Reads what ``streams`` (by topic name) have available and passes it to ``step`` in order.

    Every step gets records that arrived after those of the step before it, save copies
    delivered again.  Progress, held records and the checkpoint are kept under ``root``, from
    where the next run goes on.
    """
    progress, held = f"{root}/progress", f"{root}/held"
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                   [stream.withColumn("topic_name", F.lit(name)) for name, stream in streams.items()])
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in union.schema)

    def pass_on(records: DataFrame, number: int, position: int, seen: dict[str, int], last: Row | None) -> None:
        note = step(records, number, last.note if last else None)
        (spark.createDataFrame([(number, position, seen, note)], PROGRESS).coalesce(1)
         .write.mode("overwrite").parquet(f"{progress}/{number}"))

    def take(batch: DataFrame, batch_id: int) -> None:
        # A batch may be a single file, which one task reads; the work on its rows is for all.
        with _cached(batch.repartition("topic_name", "rec_id")) as batch:
            last = _before(spark, progress, 2 * batch_id)
            seen = dict(last.seen) if last else {}
            for name, top in batch.groupBy("topic_name").agg(F.max("rec_id")).collect():
                seen[name] = max(top, seen.get(name, top))
            reached = last.position if last else NOTHING
            position = max(reached, min(seen.values()) if len(seen) == len(streams) else NOTHING)
            ready = batch.where(F.col("rec_id") <= position)
            if len(streams) == 1:
                pass_on(ready, 2 * batch_id, position, seen, last)
                return
            write_batch(batch.where(F.col("rec_id") > position), held, batch_id)
            waiting = read_batches(spark, held, columns).where(
                (F.col("batch_id") < batch_id) & (F.col("rec_id") > reached) & (F.col("rec_id") <= position))
            # Dealt like the batch, so that a step can look for copies without moving the records again.
            with _cached(waiting.drop("batch_id").repartition("topic_name", "rec_id")) as waiting:
                pass_on(ready.unionByName(waiting), 2 * batch_id, position, seen, last)

    run_available(union.writeStream.foreachBatch(take), f"{root}/checkpoint")
    last = _before(spark, progress)
    if last and max(last.seen.values(), default=NOTHING) > last.position:
        # All that was there has been read, so nothing is missing before what is held.
        rest = read_batches(spark, held, columns).where(F.col("rec_id") > last.position).drop("batch_id")
        with _cached(rest) as rest:
            pass_on(rest, last.number | 1, max(last.seen.values()), dict(last.seen), last)
