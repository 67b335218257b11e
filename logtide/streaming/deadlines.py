"""Alerts for payment stages that are overdue.

Every record gets the topic's clock, the greatest event time of all records so far.
:func:`timeout_alerts_run` joins the records of a step with the deadlines still open and
the stages that have come before.

:func:`clocked_run` and :func:`clocked_stream` carry the same clock to logic that is called
for every key: any :class:`StatefulProcessor`, such as :class:`StageDeadlines`, which keeps
Spark state for every payment and a timer for each of its deadlines.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from logtide.plans.payment_sla import STAGE_TOPICS
from logtide.sources.sinks import DeltaTable, read_if_present
from logtide.sources.topics import Source, stream_table
from logtide.streaming.frontier import in_step_run
from logtide.streaming.lateness import latest, with_clock
from logtide.streaming.runner import (StreamDirs, append_landed, keyed_state_store, new_stream_dirs, run_available,
                                      write_batch)

WITHIN_SECONDS = 5
ALERTS = "pay_key string, stage string, due_at timestamp, rec_id long"
DEADLINES = "pay_key string, stage int, due_us long, rec_id long"


def clocked(records: DataFrame, earlier_max: int | None) -> DataFrame:
    """``records`` with ``clock_us``: the greatest event time among a record and those before it."""
    return with_clock(records, earlier_max).withColumn("clock_us", F.greatest("clock_us", F.unix_micros("ts")))


def clocked_run(spark: SparkSession, stream: DataFrame, root: str,
                prepare: Callable[[DataFrame], DataFrame] = lambda records: records) -> None:
    """Lands the stream's records under ``root`` with their clock.

    ``clock_us`` is the greatest event time among a record and those before it.  All
    records of a step have the same ``tick``: the clock at its end, in whole milliseconds.
    It serves as event time, which never makes a record late.  ``prepare`` may drop records
    that the logic does not need, once their times have counted.
    """
    def land(records: DataFrame, number: int, earlier_max: int | None) -> int | None:
        now = latest(earlier_max, records)
        rows = prepare(clocked(records.drop("topic_name"), earlier_max))
        # The watermark keeps one millisecond behind, and timers fire below it.
        tick = F.timestamp_millis(F.lit((now or 0) // 1000 + 2).cast("long"))
        rows.withColumn("tick", tick).write.mode("overwrite").parquet(f"{root}/clocked/b{number:012d}")
        return now

    in_step_run(spark, {"records": stream}, f"{root}/arrivals", land)


def clocked_stream(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The landed records, with a watermark that is the clock of all steps read so far."""
    return (spark.readStream.schema(f"{schema}, clock_us long, tick timestamp").parquet(f"{root}/clocked/*")
            .withWatermark("tick", "1 millisecond"))


class StageDeadlines(StatefulProcessor):
    """One payment: a stage that has come makes the next one due, which gives an alert if it
    has not come when the clock is past that time."""

    def __init__(self, within_seconds: int = WITHIN_SECONDS):
        self.within_us = within_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.come = handle.getValueState("come", "stages int")
        self.open = handle.getMapState("open", "stage int", "due_us long, rec_id long")

    def _overdue(self, key: tuple, clock_us: int) -> list[tuple]:
        late = [(stage, due, rec_id) for (stage,), (due, rec_id) in list(self.open.iterator()) if due < clock_us]
        for stage, _, _ in late:
            self.open.removeKey((stage,))
        return [(key[0], STAGE_TOPICS[stage], due, rec_id) for stage, due, rec_id in late]

    @staticmethod
    def _frame(alerts: list[tuple]) -> Iterator[pd.DataFrame]:
        if alerts:
            out = pd.DataFrame(alerts, columns=["pay_key", "stage", "due_at", "rec_id"])
            out["due_at"] = pd.to_datetime(out["due_at"], unit="us")
            yield out

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived = sorted(r for part in rows for r in zip(part["rec_id"].tolist(), part["stage"].tolist(),
                                                         part["ts_us"].tolist(), part["clock_us"].tolist()))
        come, alerts = (self.come.get()[0] if self.come.exists() else 0), []
        for rec_id, stage, ts_us, clock_us in arrived:
            alerts += self._overdue(key, clock_us)
            if come >> stage & 1:
                continue
            come |= 1 << stage
            if self.open.containsKey((stage,)):
                self.open.removeKey((stage,))
            if stage + 1 < len(STAGE_TOPICS) and not come >> stage + 1 & 1:
                due = ts_us + self.within_us
                self.open.updateValue((stage + 1,), (due, rec_id))
                alerts += self._overdue(key, clock_us)
                if self.open.containsKey((stage + 1,)):
                    self.handle.registerTimer(due // 1000 + 1)
        self.come.update((come,))
        yield from self._frame(alerts)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        # The watermark is one millisecond above the clock's whole milliseconds.
        yield from self._frame(self._overdue(key, (timerValues.getCurrentWatermarkInMs() - 1) * 1000))

    def close(self) -> None:
        pass


def first_of_each_stage(records: DataFrame) -> DataFrame:
    """The first record of every payment and stage: no later one changes anything."""
    first = F.min(F.struct("rec_id", F.unix_micros("ts").alias("ts_us"), "clock_us")).alias("first")
    stage = F.array_position(F.array(*map(F.lit, STAGE_TOPICS)), F.col("topic")).cast("int") - 1
    return records.groupBy("pay_key", stage.alias("stage")).agg(first).select("pay_key", "stage", "first.*")


def _stage_events(spark: SparkSession, source: Source, stream_opts: dict) -> DataFrame:
    return stream_table(spark, source, "stage_events", **stream_opts).where(
        F.col("pay_key").isNotNull() & F.col("payload").isNotNull() & F.col("topic").isin(STAGE_TOPICS)).drop("payload")


def timer_alerts_run(spark: SparkSession, source: Source, dirs: StreamDirs,
                     within_seconds: int = WITHIN_SECONDS, **stream_opts) -> None:
    """The alerts of :func:`timeout_alerts_run` from a timer for every open deadline.

    Python is called for every payment, which takes some hundredths of a second each.
    """
    # Spark also loads the logic in a process of its own that does not see shipped packages.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    clocked_run(spark, _stage_events(spark, source, stream_opts), dirs.root, first_of_each_stage)
    if read_if_present(spark, f"{dirs.root}/clocked/*") is None:
        return
    alerts = (clocked_stream(spark, dirs.root, "pay_key string, stage int, rec_id long, ts_us long")
              .groupBy("pay_key").transformWithStateInPandas(
                  StageDeadlines(within_seconds), outputStructType=ALERTS, outputMode="append", timeMode="eventTime"))
    with keyed_state_store(spark):
        run_available(alerts.writeStream.format("parquet").option("path", dirs.sink), dirs.checkpoint)


def _lacks(stage: Column) -> Column:
    """Whether ``stage`` is not among the ``stages`` that came in earlier steps."""
    return F.coalesce(F.call_function("getbit", "stages", stage), F.lit(0)) == 0


def timeout_alerts_run(spark: SparkSession, source: Source, dirs: StreamDirs,
                       within_seconds: int = WITHIN_SECONDS, **stream_opts) -> None:
    """Appends an alert as soon as a payment's next stage is overdue.

    No further record of that payment is needed: every step looks at all deadlines that were
    open before it, and records of other payments move the clock past them.  Kept are one
    small number for every payment seen, and the deadlines that were open after a step.  Run
    it again to go on with what has landed since.
    """
    seen = DeltaTable(spark, f"{dirs.root}/seen", "pay_key string, stages int",
                      lambda rows: rows.groupBy("pay_key").agg(F.bit_or("stages").alias("stages")))
    open_after = f"{dirs.root}/open"

    def step(records: DataFrame, number: int, earlier_max: int | None) -> int | None:
        now = latest(earlier_max, records)
        came = first_of_each_stage(clocked(records, earlier_max)).persist()
        waiting = read_if_present(spark, open_after, f"{DEADLINES}, batch_id long")
        waiting = spark.createDataFrame([], DEADLINES) if waiting is None else waiting.where(
            (F.col("batch_id") < number) & (F.col("due_us") >= F.lit(earlier_max))).drop("batch_id")
        payments = came.select("pay_key").unionByName(waiting.select("pay_key")).distinct()
        known = seen.read(below=number, among=payments).persist()
        new = came.join(known, "pay_key", "left").where(_lacks(F.col("stage")))
        following = F.col("stage") + 1
        due = new.where((following < len(STAGE_TOPICS)) & _lacks(following)).select(
            "pay_key", following.alias("stage"), (F.col("ts_us") + within_seconds * 1_000_000).alias("due_us"), "rec_id",
            F.col("rec_id").alias("since"))
        waiting = waiting.join(known, "pay_key", "left").where(_lacks(F.col("stage"))).drop("stages")
        awaited = came.select("pay_key", "stage", F.col("rec_id").alias("came"), F.col("clock_us").alias("came_us"))
        judged = due.unionByName(waiting, allowMissingColumns=True).join(awaited, ["pay_key", "stage"], "left").persist()
        # The awaited record itself moves the clock before it counts.
        in_time = F.col("came") < F.coalesce("since", "came")
        overdue = ~F.coalesce(in_time, F.lit(False)) & (F.coalesce("came_us", F.lit(now).cast("long")) > F.col("due_us"))
        topic = F.get(F.array(*map(F.lit, STAGE_TOPICS)), F.col("stage"))
        dirs.land(judged.where(overdue).select("pay_key", topic.alias("stage"), F.timestamp_micros("due_us").alias("due_at"),
                                               "rec_id"), number)
        still_open = F.col("since").isNotNull() & F.col("came").isNull() & (F.col("due_us") >= F.lit(now).cast("long"))
        write_batch(judged.where(still_open).select("pay_key", "stage", "due_us", "rec_id"), open_after, number)
        seen.commit(new.groupBy("pay_key").agg(F.bit_or(F.call_function("shiftleft", F.lit(1), "stage")).alias("stages")), number)
        for rows in (judged, known, came):
            rows.unpersist()
        return now

    in_step_run(spark, {"stage_events": _stage_events(spark, source, stream_opts)}, f"{dirs.root}/arrivals", step)
    append_landed(spark, dirs, ALERTS)


def payment_timeout_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All alerts of overdue payment stages, read back from the sink."""
    dirs = new_stream_dirs(spark, "timeout-alerts")
    timeout_alerts_run(spark, base_dir, dirs)
    found = read_if_present(spark, dirs.sink, ALERTS)
    return spark.createDataFrame([], ALERTS) if found is None else found


#: What the sink holds in the end (DuckDB dialect): for each deadline the first record that
#: finds the clock past it, unless the awaited stage came before that record.
PAYMENT_TIMEOUT_ALERTS_SQL = """
WITH stages AS (SELECT * FROM (VALUES (0, 'pay.requested'), (1, 'pay.validated'), (2, 'pay.posted'),
                                      (3, 'pay.sent'), (4, 'pay.delivered')) t(stage, topic)),
records AS (SELECT DISTINCT e.rec_id, e.ts, e.pay_key, s.stage, s.topic FROM stage_events e JOIN stages s USING (topic)
            WHERE e.pay_key IS NOT NULL AND e.payload IS NOT NULL),
clock AS (SELECT rec_id, max(ts) OVER (ORDER BY rec_id) AS now FROM records),
firsts AS (SELECT pay_key, stage, min(rec_id) AS rec_id, arg_min(ts, rec_id) AS ts FROM records GROUP BY ALL),
due AS (SELECT f.pay_key, s.stage, s.topic, f.ts + INTERVAL 5 SECONDS AS due_at, f.rec_id, n.rec_id AS came
        FROM firsts f JOIN stages s ON s.stage = f.stage + 1
        LEFT JOIN firsts n ON n.pay_key = f.pay_key AND n.stage = s.stage),
steps AS (SELECT now, min(rec_id) AS since FROM clock GROUP BY now),
passed AS (SELECT d.*, t.since FROM due d ASOF JOIN steps t ON d.due_at < t.now)
SELECT pay_key, topic AS stage, due_at, rec_id FROM passed
WHERE came IS NULL OR (came > rec_id AND came >= since)
"""
