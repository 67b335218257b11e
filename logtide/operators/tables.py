"""Changelog tables: latest value per key, change events and count deltas.

A changelog row replaces the previous value of its key; a NULL value is a
tombstone that deletes the key.  Order is the arrival order (``rec_id``),
never event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from logtide.operators.scans import keyed_lag, keyed_running_sum


def latest_by_key(df: DataFrame, keys: list[str], order_cols: list[str],
                  value_cols: list[str]) -> DataFrame:
    """The row with the greatest ``order_cols`` per key, tombstones included.

    Implemented as ``max(struct(order..., values...))``: a hash aggregate with
    map-side partial aggregation, so a hot key is reduced before the shuffle.
    NULL order values sort lowest.
    """
    latest = F.max(F.struct(*[F.col(c) for c in order_cols],
                            *[F.col(c) for c in value_cols])).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in order_cols + value_cols])


def snapshot(latest: DataFrame, value_col: str) -> DataFrame:
    """Drops deleted keys from a latest-value table.  Choose the latest row
    first, then drop tombstones, or deleted keys come back."""
    return latest.where(F.col(value_col).isNotNull())


def table_changes(df: DataFrame, keys: list[str], order_cols: list[str],
                  value_col: str, bucket: Column, old_col: str = "old_value",
                  new_col: str = "new_value") -> DataFrame:
    """Change events of a changelog: one row per record that changes its key's value.

    ``old_col`` is the value before (NULL if absent), ``new_col`` after (NULL
    for a delete).  Rewriting the same value, deleting an absent key and
    redelivered copies give no row.  Values compare NULL-safely and exactly.
    """
    with_prev = keyed_lag(df, keys, order_cols, value_col, bucket, old_col)
    return (with_prev.withColumnRenamed(value_col, new_col)
            .where(~F.col(old_col).eqNullSafe(F.col(new_col))))


def count_deltas(changes: DataFrame, old_col: str, new_col: str, group_col: str,
                 keep: list[str]) -> DataFrame:
    """Turns change events into +1/-1 steps per group: a move is -1 on the old
    group and +1 on the new one, a delete only the former, an insert only the latter."""
    steps = F.explode(F.array(
        F.struct(F.col(old_col).alias(group_col), F.lit(-1).alias("delta")),
        F.struct(F.col(new_col).alias(group_col), F.lit(1).alias("delta"))))
    return (changes.select(*keep, steps.alias("_step"))
            .select(*keep, "_step.*")
            .where(F.col(group_col).isNotNull()))


def running_counts(deltas: DataFrame, group_col: str, order_col: str,
                   bucket: Column, out_col: str) -> DataFrame:
    """Count per group after each step, in ``order_col`` order (skew-safe)."""
    return keyed_running_sum(deltas, [group_col], [order_col], "delta", bucket, out_col)
