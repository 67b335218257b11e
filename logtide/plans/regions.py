"""Users per region from the user-to-region changelog.

``region_updates`` is a changelog keyed by ``user_name`` whose value is the
user's region; a NULL region deletes the user.  Records apply in ``rec_id``
(arrival) order, never event time.  Regions are exact strings.

The jobs here cover the table (latest region per user), its change events,
region counts that stay right as users move (a move takes one from the old
region and adds one to the new), the large-regions report (regions holding
two or more users) and its update feed, and the ten-second coalesced feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logtide.operators.scans import DEFAULT_ROWS_PER_BUCKET, keyed_lag, range_bucket
from logtide.operators.tables import (count_deltas, latest_by_key, running_counts,
                                      snapshot, table_changes)
from logtide.sources.sinks import VersionedTable
from logtide.sources.topics import read_table

LARGE_REGION_MIN_USERS = 2
FLUSH_INTERVAL_SECONDS = 10


def keyed_updates(updates: DataFrame) -> DataFrame:
    """Records that carry a user; redelivered copies are left in, because
    every job below is idempotent under them (a copy re-applies the same value)."""
    return updates.where(F.col("user_name").isNotNull())


# ---------------------------------------------------------------- table form

def latest_user_region_of(updates: DataFrame) -> DataFrame:
    latest = latest_by_key(keyed_updates(updates), ["user_name"], ["rec_id"],
                           ["region", "ts"])
    return snapshot(latest, "region").select("user_name", "region", "rec_id", "ts")


def region_user_counts_of(updates: DataFrame) -> DataFrame:
    return (latest_user_region_of(updates).groupBy("region")
            .agg(F.count(F.lit(1)).alias("user_count")))


def large_regions_of(updates: DataFrame, min_users: int = LARGE_REGION_MIN_USERS) -> DataFrame:
    return region_user_counts_of(updates).where(F.col("user_count") >= min_users)


def rekey_user_to_region_of(updates: DataFrame) -> DataFrame:
    """Current user rows re-keyed by region (key and value both the region)."""
    return latest_user_region_of(updates).select(
        "user_name", F.col("region").alias("group_key"), F.col("region").alias("group_value"))


# ------------------------------------------------------------- change events

def _bucket(updates: DataFrame, rows_per_bucket: int) -> Column:
    return range_bucket(keyed_updates(updates), "rec_id", rows_per_bucket)


def user_region_changes_of(updates: DataFrame,
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                           bucket: Column | None = None) -> DataFrame:
    """One row per record that changes its user's region: old and new region."""
    recs = keyed_updates(updates).select("user_name", "rec_id", "ts", "region")
    bucket = bucket if bucket is not None else _bucket(updates, rows_per_bucket)
    return table_changes(recs, ["user_name"], ["rec_id"], "region", bucket,
                         "old_region", "new_region")


def user_region_changelog_of(updates: DataFrame,
                             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    return user_region_changes_of(updates, rows_per_bucket).select(
        "user_name", "rec_id", "old_region", "new_region")


def region_count_changelog_of(updates: DataFrame,
                              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Count of each region after every step; an emptied region shows 0."""
    bucket = _bucket(updates, rows_per_bucket)
    changes = user_region_changes_of(updates, bucket=bucket)
    deltas = count_deltas(changes, "old_region", "new_region", "region", ["rec_id"])
    return running_counts(deltas, "region", "rec_id", bucket, "user_count").select(
        "region", "rec_id", "user_count")


def region_count_filter_changelog_of(updates: DataFrame,
                                     min_users: int = LARGE_REGION_MIN_USERS,
                                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                                     ) -> DataFrame:
    """The count changelog with failing counts turned into tombstones (NULL)."""
    steps = region_count_changelog_of(updates, rows_per_bucket)
    return steps.withColumn("user_count", F.when(F.col("user_count") >= min_users,
                                                 F.col("user_count")))


def large_regions_feed_of(updates: DataFrame, min_users: int = LARGE_REGION_MIN_USERS,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Count steps leaving a region at ``min_users`` or more; tombstones stripped."""
    return region_count_changelog_of(updates, rows_per_bucket).where(
        F.col("user_count") >= min_users)


def coalesced_region_updates_of(updates: DataFrame,
                                interval_seconds: int = FLUSH_INTERVAL_SECONDS,
                                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per user and flush interval (by the change's event time), the latest change."""
    width = interval_seconds * 1_000_000
    us = F.unix_micros("ts")
    changes = user_region_changes_of(updates, rows_per_bucket).withColumn(
        "interval_start", F.timestamp_micros(us - F.pmod(us, F.lit(width))))
    latest = latest_by_key(changes, ["user_name", "interval_start"], ["rec_id"],
                           ["new_region"])
    return latest.select("user_name", "interval_start",
                         F.col("new_region").alias("region"), "rec_id")


# --------------------------------------------------------------- merge form

def merge_latest_of(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merges changelog records into a latest-region table (user_name, region,
    rec_id): per user the batch record with the greatest rec_id replaces the
    target row unless the target already holds a later one.  A deleted user stays
    as a row with a NULL region, so that an old copy arriving later does not bring
    the user back.  Merging the same batch twice changes nothing."""
    incoming = latest_by_key(keyed_updates(batch), ["user_name"], ["rec_id"], ["region"])
    t = target.select("user_name", F.col("region").alias("t_region"),
                      F.col("rec_id").alias("t_rec_id"))
    b = incoming.select("user_name", F.col("region").alias("b_region"),
                        F.col("rec_id").alias("b_rec_id"))
    take_batch = F.col("b_rec_id").isNotNull() & (
        F.col("t_rec_id").isNull() | (F.col("b_rec_id") >= F.col("t_rec_id")))
    return t.join(b, "user_name", "full_outer").select(
        "user_name",
        F.when(take_batch, F.col("b_region")).otherwise(F.col("t_region")).alias("region"),
        F.when(take_batch, F.col("b_rec_id")).otherwise(F.col("t_rec_id")).alias("rec_id"))


def current_users(table: VersionedTable) -> DataFrame:
    """The users of the last committed version, without the deleted ones."""
    rows = table.read()
    if rows is None:
        rows = table.spark.createDataFrame([], "user_name string, region string, rec_id bigint")
    return rows.where(F.col("region").isNotNull()).select("user_name", "region", "rec_id")


def merge_into_table(table: VersionedTable, batch: DataFrame, version: int) -> DataFrame:
    """Applies ``batch`` to the table's version below ``version`` and commits the
    result as ``version``; replaying the same version gives the same table."""
    base_v = table.latest_version(below=version)
    base = table.read(base_v) if base_v is not None else None
    if base is None:
        base = batch.sparkSession.createDataFrame(
            [], "user_name string, region string, rec_id bigint")
    merged = merge_latest_of(base.select("user_name", "region", "rec_id"), batch)
    table.commit(merged, version)
    return current_users(table)


# ------------------------------------------------------- jobs on a folder

def _updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "region_updates")


def large_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions that currently hold at least two users."""
    return large_regions_of(_updates(spark, base_dir))


def latest_user_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's latest region; deleted users are absent."""
    return latest_user_region_of(_updates(spark, base_dir))


def region_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current users of every non-empty region."""
    return region_user_counts_of(_updates(spark, base_dir))


def rekey_user_to_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current users re-keyed by region for regrouping."""
    return rekey_user_to_region_of(_updates(spark, base_dir))


def user_region_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts and deletes of the user-region table as old/new change events."""
    return user_region_changelog_of(_updates(spark, base_dir))


def region_count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every region count step as users move or are deleted."""
    return region_count_changelog_of(_updates(spark, base_dir))


def region_count_filter_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region count steps with counts under two turned into tombstones."""
    return region_count_filter_changelog_of(_updates(spark, base_dir))


def large_regions_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count updates that leave a region at two or more users."""
    return large_regions_feed_of(_updates(spark, base_dir))


def coalesced_region_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's changes collapsed to the latest per ten-second interval."""
    return coalesced_region_updates_of(_updates(spark, base_dir))


# ------------------------------------ SQL of the same results (DuckDB dialect)
# Each statement runs over views named after the tables and states what the
# job of the same name returns.

_CURRENT_SQL = """
WITH recs AS (SELECT DISTINCT rec_id, ts, user_name, region FROM region_updates
              WHERE user_name IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY rec_id DESC) AS rn
           FROM recs)
"""

LATEST_USER_REGION_SQL = _CURRENT_SQL + """
SELECT user_name, region, rec_id, ts FROM ranked WHERE rn = 1 AND region IS NOT NULL
"""

REGION_USER_COUNTS_SQL = _CURRENT_SQL + """
SELECT region, count(*) AS user_count FROM ranked
WHERE rn = 1 AND region IS NOT NULL GROUP BY region
"""

LARGE_REGIONS_SQL = _CURRENT_SQL + """
SELECT region, count(*) AS user_count FROM ranked
WHERE rn = 1 AND region IS NOT NULL GROUP BY region HAVING count(*) >= 2
"""

REKEY_USER_TO_REGION_SQL = _CURRENT_SQL + """
SELECT user_name, region AS group_key, region AS group_value FROM ranked
WHERE rn = 1 AND region IS NOT NULL
"""

_CHANGES_SQL = """
WITH recs AS (SELECT DISTINCT rec_id, ts, user_name, region FROM region_updates
              WHERE user_name IS NOT NULL),
stepped AS (SELECT user_name, rec_id, ts,
                   lag(region) OVER (PARTITION BY user_name ORDER BY rec_id) AS old_region,
                   region AS new_region
            FROM recs),
changes AS (SELECT * FROM stepped WHERE old_region IS DISTINCT FROM new_region),
deltas AS (SELECT old_region AS region, rec_id, -1 AS d FROM changes WHERE old_region IS NOT NULL
           UNION ALL
           SELECT new_region AS region, rec_id, 1 AS d FROM changes WHERE new_region IS NOT NULL),
steps AS (SELECT region, rec_id,
                 sum(d) OVER (PARTITION BY region ORDER BY rec_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS user_count
          FROM deltas)
"""

USER_REGION_CHANGELOG_SQL = _CHANGES_SQL + """
SELECT user_name, rec_id, old_region, new_region FROM changes
"""

REGION_COUNT_CHANGELOG_SQL = _CHANGES_SQL + """
SELECT region, rec_id, CAST(user_count AS BIGINT) AS user_count FROM steps
"""

REGION_COUNT_FILTER_CHANGELOG_SQL = _CHANGES_SQL + """
SELECT region, rec_id, CAST(CASE WHEN user_count >= 2 THEN user_count END AS BIGINT) AS user_count
FROM steps
"""

LARGE_REGIONS_FEED_SQL = _CHANGES_SQL + """
SELECT region, rec_id, CAST(user_count AS BIGINT) AS user_count FROM steps WHERE user_count >= 2
"""

COALESCED_REGION_UPDATES_SQL = _CHANGES_SQL + """
, tagged AS (SELECT user_name, rec_id, new_region,
                    make_timestamp((epoch_us(ts) - (epoch_us(ts) % 10000000
                                    + 10000000) % 10000000)) AS interval_start
             FROM changes),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_name, interval_start
                                        ORDER BY rec_id DESC) AS rn FROM tagged)
SELECT user_name, interval_start, new_region AS region, rec_id FROM ranked WHERE rn = 1
"""


# ------------------------------------------------------------ regions over time

def user_region_history_of(updates: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per stay of a user in a region: from the record that began it to the one
    that ended it (NULL if it goes on).

    A stay ends with the user's next change, which is the previous one seen from the end, so
    the lookup is spread over ``rec_id`` ranges like every other.
    """
    changes = user_region_changes_of(updates, rows_per_bucket).select("user_name", "rec_id", "new_region")
    changes = changes.withColumn("_back", -F.col("rec_id"))
    ended = keyed_lag(changes, ["user_name"], ["_back"], "rec_id",
                      range_bucket(changes, "_back", rows_per_bucket), "to_rec_id")
    return ended.where(F.col("new_region").isNotNull()).select(
        "user_name", F.col("new_region").alias("region"), F.col("rec_id").alias("from_rec_id"), "to_rec_id")


def users_at(history: DataFrame, rec_id: int) -> DataFrame:
    """``user_name`` and ``region`` of all users right after the record ``rec_id``."""
    stays = (F.col("from_rec_id") <= rec_id) & (F.col("to_rec_id").isNull() | (F.col("to_rec_id") > rec_id))
    return history.where(stays).select("user_name", "region")


def user_region_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each user was in which region."""
    return user_region_history_of(_updates(spark, base_dir))


USER_REGION_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT rec_id, user_name, region FROM region_updates WHERE user_name IS NOT NULL),
c AS (SELECT * FROM (SELECT *, lag(region) OVER (PARTITION BY user_name ORDER BY rec_id) AS old FROM r)
      WHERE old IS DISTINCT FROM region)
SELECT user_name, region, rec_id AS from_rec_id, to_rec_id
FROM (SELECT *, lead(rec_id) OVER (PARTITION BY user_name ORDER BY rec_id) AS to_rec_id FROM c)
WHERE region IS NOT NULL
"""
