"""Ad status: impressions joined to clicks within five seconds.

Left input ``impressions``, right input ``clickthroughs``.  An impression
and a click match when the ad key is equal (exact string) and their event
times differ by at most the window, both ends inclusive, either direction.
Records without an ad key or status are skipped; redelivered copies count
once.

Two readings of the outer join are offered:

* settled: a side is labelled unmatched only when it matches nothing at
  all (what a batch or watermark-closed join returns);
* eager (the live feed): every matching pair is emitted when its later
  record arrives, and every record is first emitted alone, unmatched,
  unless a matching record of the other side arrived before it.  On equal
  ``rec_id`` the impression counts as earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.functions.labels import MISSING_CLICK, MISSING_IMPRESSION, join_status_label
from logtide.operators.interval_join import interval_join
from logtide.operators.records import keyed_records
from logtide.session import work_root
from logtide.sources.topics import read_table

WINDOW_SECONDS = 5.0


def side(df: DataFrame, prefix: str) -> DataFrame:
    """Distinct records with an ad key and a status; column names start with ``prefix``."""
    recs = keyed_records(df, ["ad_key"], required=["status"])
    return recs.select(F.col("ad_key").alias(f"{prefix}_ad_key"),
                       F.col("rec_id").alias(f"{prefix}_rec_id"),
                       F.col("ts").alias(f"{prefix}_ts"),
                       F.col("status").alias(f"{prefix}_status"))


def joined_of(impressions: DataFrame, clicks: DataFrame, how: str,
              within_seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Interval-joined impressions and clicks (``how``: inner, left or full)."""
    j = interval_join(side(impressions, "imp"), side(clicks, "click"),
                      "imp_ad_key", "click_ad_key", "imp_ts", "click_ts",
                      within_seconds, how)
    return j.select(F.coalesce("imp_ad_key", "click_ad_key").alias("ad_key"),
                    "imp_rec_id", "imp_ts", "imp_status",
                    "click_rec_id", "click_ts", "click_status")


_PAIR_COLS = ["ad_key", "imp_rec_id", "imp_ts", "click_rec_id", "click_ts"]


def impression_click_outer_pairs_of(impressions: DataFrame, clicks: DataFrame,
                                    within_seconds: float = WINDOW_SECONDS) -> DataFrame:
    return joined_of(impressions, clicks, "full", within_seconds).select(*_PAIR_COLS)


def impression_click_left_pairs_of(impressions: DataFrame, clicks: DataFrame,
                                   within_seconds: float = WINDOW_SECONDS) -> DataFrame:
    return joined_of(impressions, clicks, "left", within_seconds).select(*_PAIR_COLS)


def _status() -> F.Column:
    return join_status_label([F.col("imp_status"), F.col("click_status")],
                             [MISSING_IMPRESSION, MISSING_CLICK])


def ad_status_settled_of(impressions: DataFrame, clicks: DataFrame,
                         within_seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Pairs ``shown/clicked``; unmatched impressions ``shown/not-clicked-yet``;
    unmatched clicks ``null/clicked``."""
    full = joined_of(impressions, clicks, "full", within_seconds)
    return full.select("ad_key", "imp_rec_id", "click_rec_id", _status().alias("status"))


def eager_feed_from_joined(full: DataFrame) -> DataFrame:
    """The live feed from a full interval join; see the module docstring."""
    pairs = full.where(F.col("imp_rec_id").isNotNull() & F.col("click_rec_id").isNotNull())
    pair_rows = pairs.select(
        "ad_key", "imp_rec_id", "click_rec_id", _status().alias("status"),
        F.greatest("imp_rec_id", "click_rec_id").alias("emit_rec_id"))
    # An impression is first shown unmatched unless a matching click arrived strictly before it.
    imp_rows = (full.where(F.col("imp_rec_id").isNotNull())
                .groupBy("imp_rec_id", "ad_key", "imp_status")
                .agg(F.min("click_rec_id").alias("_first_click"))
                .where(F.col("_first_click").isNull()
                       | (F.col("_first_click") >= F.col("imp_rec_id")))
                .select("ad_key", "imp_rec_id", F.lit(None).cast("long").alias("click_rec_id"),
                        F.concat(F.col("imp_status"), F.lit("/" + MISSING_CLICK)).alias("status"),
                        F.col("imp_rec_id").alias("emit_rec_id")))
    # A click is shown alone unless a matching impression arrived before it or with it.
    click_rows = (full.where(F.col("click_rec_id").isNotNull())
                  .groupBy("click_rec_id", "ad_key", "click_status")
                  .agg(F.min("imp_rec_id").alias("_first_imp"))
                  .where(F.col("_first_imp").isNull()
                         | (F.col("_first_imp") > F.col("click_rec_id")))
                  .select("ad_key", F.lit(None).cast("long").alias("imp_rec_id"), "click_rec_id",
                          F.concat(F.lit(MISSING_IMPRESSION + "/"), F.col("click_status"))
                          .alias("status"),
                          F.col("click_rec_id").alias("emit_rec_id")))
    return pair_rows.unionByName(imp_rows).unionByName(click_rows)


def ad_status_feed_of(impressions: DataFrame, clicks: DataFrame,
                      within_seconds: float = WINDOW_SECONDS) -> DataFrame:
    """The live feed.  The full join feeds three derived parts, so it is
    written once to the checkpoint folder instead of being recomputed (and
    its inputs re-read) for each part."""
    full = joined_of(impressions, clicks, "full", within_seconds)
    work_root(full.sparkSession)
    return eager_feed_from_joined(full.checkpoint(eager=True))


def latest_status_of(feed: DataFrame) -> DataFrame:
    """Per ad key, the feed row with the greatest (emit, impression, click) rec_ids."""
    last = F.max(F.struct("emit_rec_id", "imp_rec_id", "click_rec_id", "status")).alias("_last")
    return feed.groupBy("ad_key").agg(last).select(
        "ad_key", "_last.imp_rec_id", "_last.click_rec_id", "_last.status", "_last.emit_rec_id")


def ad_status_latest_of(impressions: DataFrame, clicks: DataFrame,
                        within_seconds: float = WINDOW_SECONDS) -> DataFrame:
    return latest_status_of(ad_status_feed_of(impressions, clicks, within_seconds))


# ------------------------------------------------------- jobs on a folder

def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "impressions"), read_table(spark, base_dir, "clickthroughs")


def ad_status_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live ad-status feed: provisional and matched rows with their emit position."""
    return ad_status_feed_of(*_inputs(spark, base_dir))


def ad_status_settled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled ad status from the full interval join."""
    return ad_status_settled_of(*_inputs(spark, base_dir))


def ad_status_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last feed row per ad."""
    return ad_status_latest_of(*_inputs(spark, base_dir))


def impression_click_outer_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer interval join rows of impressions and clicks."""
    return impression_click_outer_pairs_of(*_inputs(spark, base_dir))


def impression_click_left_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left interval join rows: every impression with its clicks, or none."""
    return impression_click_left_pairs_of(*_inputs(spark, base_dir))


# ------------------------------------ SQL of the same results (DuckDB dialect)

_JOIN_SQL = """
WITH imp AS (SELECT DISTINCT rec_id, ts, ad_key, status FROM impressions
             WHERE ad_key IS NOT NULL AND status IS NOT NULL),
clk AS (SELECT DISTINCT rec_id, ts, ad_key, status FROM clickthroughs
        WHERE ad_key IS NOT NULL AND status IS NOT NULL),
outer_rows AS (
  SELECT coalesce(i.ad_key, c.ad_key) AS ad_key, i.rec_id AS imp_rec_id, i.ts AS imp_ts,
         i.status AS imp_status, c.rec_id AS click_rec_id, c.ts AS click_ts,
         c.status AS click_status
  FROM imp i FULL OUTER JOIN clk c
    ON i.ad_key = c.ad_key AND abs(epoch_us(c.ts) - epoch_us(i.ts)) <= 5000000),
pairs AS (SELECT * FROM outer_rows WHERE imp_rec_id IS NOT NULL AND click_rec_id IS NOT NULL),
feed AS (
  SELECT ad_key, imp_rec_id, click_rec_id, imp_status || '/' || click_status AS status,
         greatest(imp_rec_id, click_rec_id) AS emit_rec_id FROM pairs
  UNION ALL
  SELECT i.ad_key, i.rec_id, NULL, i.status || '/not-clicked-yet', i.rec_id FROM imp i
  WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.imp_rec_id = i.rec_id
                    AND p.click_rec_id < i.rec_id)
  UNION ALL
  SELECT c.ad_key, NULL, c.rec_id, 'null/' || c.status, c.rec_id FROM clk c
  WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.click_rec_id = c.rec_id
                    AND p.imp_rec_id <= c.rec_id))
"""

IMPRESSION_CLICK_OUTER_PAIRS_SQL = _JOIN_SQL + """
SELECT ad_key, imp_rec_id, imp_ts, click_rec_id, click_ts FROM outer_rows
"""

IMPRESSION_CLICK_LEFT_PAIRS_SQL = _JOIN_SQL + """
SELECT ad_key, imp_rec_id, imp_ts, click_rec_id, click_ts FROM outer_rows
WHERE imp_rec_id IS NOT NULL
"""

AD_STATUS_SETTLED_SQL = _JOIN_SQL + """
SELECT ad_key, imp_rec_id, click_rec_id,
       coalesce(imp_status, 'null') || '/' || coalesce(click_status, 'not-clicked-yet') AS status
FROM outer_rows
"""

AD_STATUS_FEED_SQL = _JOIN_SQL + """
SELECT ad_key, imp_rec_id, click_rec_id, status, emit_rec_id FROM feed
"""

AD_STATUS_LATEST_SQL = _JOIN_SQL + """
SELECT ad_key, imp_rec_id, click_rec_id, status, emit_rec_id FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_key ORDER BY emit_rec_id DESC,
         imp_rec_id DESC NULLS LAST, click_rec_id DESC NULLS LAST) AS rn FROM feed)
WHERE rn = 1
"""


# ------------------------------------------------------- click-through report

def _hits(records: DataFrame, others: DataFrame, own: str, other: str, within_seconds: float) -> DataFrame:
    """Per ad: the records of one side, and how many of them match the other side."""
    joined = interval_join(records, others, f"{own}_ad_key", f"{other}_ad_key", f"{own}_ts", f"{other}_ts",
                           within_seconds, "left")
    # A record with several matches counts once; grouping by record first also splits a hot ad.
    once = joined.groupBy(F.col(f"{own}_ad_key").alias("ad_key"), f"{own}_rec_id").agg(
        F.max(F.col(f"{other}_rec_id").isNotNull().cast("long")).alias("hit"))
    return once.groupBy("ad_key").agg(F.count("*").alias(f"{own}s"), F.sum("hit").alias(f"{own}_hits"))


def ad_click_rates_of(impressions: DataFrame, clicks: DataFrame,
                      within_seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Per ad: impressions, those clicked, clicks, those without an impression, and the rate."""
    shown, clicked = side(impressions, "imp"), side(clicks, "click")
    both = _hits(shown, clicked, "imp", "click", within_seconds).join(
        _hits(clicked, shown, "click", "imp", within_seconds), "ad_key", "full_outer").na.fill(0)
    return both.select(
        "ad_key", F.col("imps").alias("impressions"), F.col("imp_hits").alias("clicked"), "clicks",
        (F.col("clicks") - F.col("click_hits")).alias("lone_clicks"),
        F.when(F.col("imps") > 0, F.col("imp_hits") / F.col("imps")).alias("click_rate"))


def ad_click_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click-through report per ad, to see which ads work and which clicks lack an impression."""
    return ad_click_rates_of(*_inputs(spark, base_dir))


AD_CLICK_RATES_SQL = """
WITH i AS (SELECT DISTINCT rec_id, ts, ad_key FROM impressions WHERE ad_key IS NOT NULL AND status IS NOT NULL),
     c AS (SELECT DISTINCT rec_id, ts, ad_key FROM clickthroughs WHERE ad_key IS NOT NULL AND status IS NOT NULL),
     pairs AS (SELECT i.rec_id AS imp, c.rec_id AS click FROM i JOIN c ON i.ad_key = c.ad_key
               AND abs(epoch_us(i.ts) - epoch_us(c.ts)) <= 5000000),
     a AS (SELECT ad_key, count(*) AS impressions, count(*) FILTER (rec_id IN (SELECT imp FROM pairs)) AS clicked
           FROM i GROUP BY ad_key),
     b AS (SELECT ad_key, count(*) AS clicks,
                  count(*) FILTER (rec_id NOT IN (SELECT click FROM pairs)) AS lone_clicks FROM c GROUP BY ad_key)
SELECT ad_key, coalesce(impressions, 0) AS impressions, coalesce(clicked, 0) AS clicked,
       coalesce(clicks, 0) AS clicks, coalesce(lone_clicks, 0) AS lone_clicks,
       CASE WHEN impressions > 0 THEN clicked / impressions END AS click_rate
FROM a FULL JOIN b USING (ad_key)
"""
