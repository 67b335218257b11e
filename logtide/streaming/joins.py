"""Joins of streams within a few seconds of event time.

Late records are dropped exactly first (:mod:`logtide.streaming.lateness`).  A record that
is not late is at most the retention older than the clock, the greatest event time so far.
So each step can settle the records that the clock has left that far behind, and the reach
of the join: nothing that may still come matches them.  A step joins them with the records
around them alone, so what it reads is bounded by the retention and its own span of time,
and every record is settled once.  To close every window at the end of the input, a job
lands an end-of-input marker in its control folder and runs once more.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logtide.functions.labels import MISSING_CLICK, MISSING_IMPRESSION, join_status_label
from logtide.operators.interval_join import interval_join
from logtide.plans import ads
from logtide.plans.payment_sla import REC_ID_COLS, STAGES, last_path, stage_chain_of
from logtide.sources.schemas import schema_of
from logtide.sources.sinks import read_if_present
from logtide.sources.topics import Source
from logtide.streaming.lateness import clean_folder, clean_stream, drop_late_run
from logtide.streaming.runner import (StreamDirs, append_landed, new_stream_dirs, read_batches, run_available,
                                      write_batch)

RETENTION_SECONDS = 24 * 3600
WINDOW_SECONDS = 5
#: Width of the slices of time that a hot ad is cut into; wide enough that few records lie at a border.
SLICE_SECONDS = 60


def _kept(*cols: str) -> Column:
    """Keeps rows whose ``cols`` are all set.  Written as one expression over the
    event time too, so the filter stays above the watermark and the keyless
    end-of-input marker still moves the watermark before it is dropped."""
    cond = F.col("ts").isNotNull()
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return F.coalesce(cond, F.lit(False))


def _within(t: Column, anchor: Column, seconds: int) -> Column:
    return t.between(anchor - F.expr(f"INTERVAL {seconds} SECONDS"),
                     anchor + F.expr(f"INTERVAL {seconds} SECONDS"))


# ------------------------------------------------------------- ad status

AD_TOPICS = ["impressions", "clickthroughs"]


def left_join_in_time(left: DataFrame, right: DataFrame, l: str, r: str) -> DataFrame:
    """Each left record with the right ones of its ad within the window, or alone.

    Columns start with ``l`` and ``r``.  The join is on the ad and a slice of time, so that
    the records and the state of a hot ad are spread over many tasks.  A left record lies in
    one slice; a right record near a border is copied into the slice behind it too.
    """
    def time_slice(t: Column) -> Column:
        return F.floor(F.unix_seconds(t) / SLICE_SECONDS)

    reach = F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")
    t = F.col(f"{r}_ts")
    left = left.withColumn("_left_slice", time_slice(F.col(f"{l}_ts")))
    right = right.withColumn("_right_slice", F.explode(F.sequence(time_slice(t - reach), time_slice(t + reach))))
    near = ((F.col(f"{l}_ad_key") == F.col(f"{r}_ad_key")) & (F.col("_left_slice") == F.col("_right_slice"))
            & _within(t, F.col(f"{l}_ts"), WINDOW_SECONDS))
    return left.join(right, near, "left_outer").drop("_left_slice", "_right_slice")


#: Takes the records of each table and the condition that a record of that time is settled now.
SettledJoin = Callable[[Mapping[str, DataFrame], Callable[[str], Column]], DataFrame]


def _settle_run(spark: SparkSession, source: Source, tables: list[str], dirs: StreamDirs, join: SettledJoin,
                schema: str, reach_seconds: int, close: bool, retention_seconds: int, stream_opts: dict) -> None:
    """Appends to the sink what ``join`` finds for the records that each step settles.

    ``reach_seconds`` is how far apart the first and last record of a joined row can be.
    """
    reach_us = reach_seconds * 1_000_000
    behind_us = retention_seconds * 1_000_000 + reach_us

    def settle(number: int, earlier_max: int | None, now: int) -> None:
        def between(t: str, margin_us: int) -> Column:
            below = F.col(t) < F.timestamp_micros(F.lit(now - behind_us + margin_us).cast("long"))
            if earlier_max is None:
                return below
            return below & (F.col(t) >= F.timestamp_micros(F.lit(earlier_max - behind_us - margin_us).cast("long")))

        near = {t: spark.read.schema(schema_of(t)).parquet(f"{clean_folder(dirs, t)}/*").where(between("ts", reach_us + 1))
                for t in tables}
        dirs.land(join(near, lambda t: between(t, 0)), number)

    drop_late_run(spark, source, tables, dirs, retention_seconds, then=settle, **stream_opts)
    if close:
        dirs.close_input(spark, tables[0])
        drop_late_run(spark, source, tables, dirs, retention_seconds, then=settle, **stream_opts)
    append_landed(spark, dirs, schema)


SETTLED_OUT = "ad_key string, imp_rec_id long, click_rec_id long, status string"


def settled_ad_status_run(spark: SparkSession, source: Source, dirs: StreamDirs,
                          retention_seconds: int = RETENTION_SECONDS, close: bool = True,
                          **stream_opts) -> None:
    """Full outer interval join of the impression and click streams, labelled.

    It is made of two left joins, each of which decides its own side's records once: every
    impression with its clicks, and the clicks that have no impression.
    """
    def join(near: Mapping[str, DataFrame], settled: Callable[[str], Column]) -> DataFrame:
        imps, clicks = ads.side(near["impressions"], "imp"), ads.side(near["clickthroughs"], "click")
        shown = left_join_in_time(imps.where(settled("imp_ts")), clicks, "imp", "click")
        missed = left_join_in_time(clicks.where(settled("click_ts")), imps, "click", "imp")
        joined = shown.unionByName(missed.where(F.col("imp_rec_id").isNull()))
        return joined.select(F.coalesce("imp_ad_key", "click_ad_key").alias("ad_key"), "imp_rec_id", "click_rec_id",
                             join_status_label([F.col("imp_status"), F.col("click_status")],
                                               [MISSING_IMPRESSION, MISSING_CLICK]).alias("status"))

    _settle_run(spark, source, AD_TOPICS, dirs, join, SETTLED_OUT, WINDOW_SECONDS, close, retention_seconds, stream_opts)


def ad_status_settled_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled ad status from the streaming full outer join, read back."""
    dirs = new_stream_dirs(spark, "ad-settled")
    settled_ad_status_run(spark, base_dir, dirs, close=not dirs.resumed)
    return spark.read.schema(SETTLED_OUT).parquet(dirs.sink)


# ----------------------------------------------------------- payment SLA

PATHS_OUT = "pay_key string, path string, " + ", ".join(f"{c} long" for c in REC_ID_COLS)


def payment_paths_run(spark: SparkSession, source: Source, dirs: StreamDirs,
                      retention_seconds: int = RETENTION_SECONDS, close: bool = True,
                      **stream_opts) -> None:
    """Chained left interval joins of the five stage streams (moving anchor).

    A request is settled with all its stages, the last of which may be a window for every
    stage away from it.
    """
    def join(near: Mapping[str, DataFrame], settled: Callable[[str], Column]) -> DataFrame:
        events = near["stage_events"]
        return stage_chain_of(events.where((F.col("topic") != STAGES[0][0]) | settled("ts")), WINDOW_SECONDS)

    _settle_run(spark, source, ["stage_events"], dirs, join, PATHS_OUT, WINDOW_SECONDS * (len(STAGES) - 1), close,
                retention_seconds, stream_opts)


def payment_sla_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last path per payment, taken when reading the streaming job's sink."""
    dirs = new_stream_dirs(spark, "payment-sla")
    payment_paths_run(spark, base_dir, dirs, close=not dirs.resumed)
    return last_path(spark.read.schema(PATHS_OUT).parquet(dirs.sink))


# ------------------------------------------------------ eager ad status

EAGER_OUT = "ad_key string, imp_rec_id long, click_rec_id long, status string, emit_rec_id long"
SEEN = "side int, ad_key string, rec_id long, ts timestamp, status string"


def feed_of_new(known: DataFrame) -> DataFrame:
    """Feed rows of the records marked ``new``, given all records that can match them.

    A record (``side`` 0: impression, 1: click) gives one row for each match that
    arrived before it, or a row of its own if there is none.  Among new records
    the ``rec_id`` tells which came first, an impression before a click of the same one.
    """
    feeds = []
    for side, imp, click in ((0, "", "other_"), (1, "other_", "")):
        own = known.where((F.col("side") == side) & F.col("new")).select("ad_key", "rec_id", "ts", "status")
        other = known.where(F.col("side") != side).select(
            *[F.col(c).alias(f"other_{c}") for c in ("ad_key", "rec_id", "ts", "status", "new")])
        before = ~F.col("other_new") | (F.col("other_rec_id") < F.col("rec_id") + side)
        rows = interval_join(own, other, "ad_key", "other_ad_key", "ts", "other_ts", WINDOW_SECONDS, "left", also=before)
        feeds.append(rows.select(
            "ad_key", F.col(f"{imp}rec_id").alias("imp_rec_id"), F.col(f"{click}rec_id").alias("click_rec_id"),
            join_status_label([F.col(f"{imp}status"), F.col(f"{click}status")],
                              [MISSING_IMPRESSION, MISSING_CLICK]).alias("status"),
            F.col("rec_id").alias("emit_rec_id")))
    return feeds[0].unionByName(feeds[1])


def eager_ad_status_run(spark: SparkSession, source: Source, dirs: StreamDirs,
                        retention_seconds: int = RETENTION_SECONDS, **stream_opts) -> None:
    """The live ad-status feed on the two streams, one folder of rows per batch.

    Every batch adds its records to a folder of seen ones and joins them with
    those of its own time range, so what a batch reads does not grow with the
    history.  The join is bucketed by time, which spreads a hot ad over many
    tasks.  A copy of a seen record is dropped; a replayed batch writes the same again.
    """
    seen = f"{dirs.root}/seen"

    def step(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
        margin = WINDOW_SECONDS * 1_000_000
        near = F.col("ts").between(F.timestamp_micros(F.lit(first).cast("long") - margin),
                                   F.timestamp_micros(F.lit(last).cast("long") + margin))
        new = batch.dropDuplicates(["side", "rec_id"])
        earlier = read_if_present(spark, seen, f"{SEEN}, batch_id long")
        if earlier is not None:
            new = new.join(earlier.where(near & (F.col("batch_id") < batch_id)).select("side", "rec_id"),
                           ["side", "rec_id"], "left_anti")
        write_batch(new, seen, batch_id)
        known = read_batches(spark, seen, SEEN).where(near & (F.col("batch_id") <= batch_id))
        write_batch(feed_of_new(known.withColumn("new", F.col("batch_id") == batch_id)), dirs.sink, batch_id)

    sides = [clean_stream(spark, dirs, table).where(_kept("ad_key", "status"))
             .select(F.lit(side).alias("side"), "ad_key", "rec_id", "ts", "status")
             for side, table in enumerate(AD_TOPICS)]
    drop_late_run(spark, source, AD_TOPICS, dirs, retention_seconds, **stream_opts)
    run_available(sides[0].unionByName(sides[1]).writeStream.foreachBatch(step), dirs.checkpoint)


def ad_status_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row the streaming eager ad-status feed emitted, read back."""
    dirs = new_stream_dirs(spark, "ad-eager")
    eager_ad_status_run(spark, base_dir, dirs)
    return read_batches(spark, dirs.sink, EAGER_OUT).drop("batch_id")
