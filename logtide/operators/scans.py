"""Skew-safe ordered scans per key: running sums and previous values.

A window partitioned only by key puts every row of a hot key (one region,
one word) into one task.  These operators split each key's ordered rows
into ranges of the order column ("buckets"), scan each (key, bucket) in its
own task, and stitch the ranges together with a per-bucket summary that is
tiny next to the data: a prefix offset for sums, the last value for lags.
The result equals the plain per-key window exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000


#: Ranges of the histogram that buckets are cut from; bounds what the driver reads.
HISTOGRAM_RANGES = 1024


def range_bucket(df: DataFrame, order_col: str,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Column:
    """Bucket expression cutting ``order_col`` into ranges of about ``rows_per_bucket`` rows.

    It costs a count, and a histogram of the single column if the rows need more
    than one bucket.  Thin neighbouring ranges share a bucket; a crowded range is
    cut evenly between its own smallest and greatest value.  The first and last
    range take the outermost values, so that clustered ids or a few far-off
    values do not pile rows up.
    """
    at = F.col(order_col).cast("long")
    if df.agg(F.count(order_col)).first()[0] <= rows_per_bucket:
        # Not a constant, which would turn joins on the bucket into nested loops.
        return _step(at, F.lit(0), F.lit(1), F.lit(0))
    lo, hi = df.agg(F.percentile_approx(at, [0.0001, 0.9999], 100_000)).first()[0]
    width = (hi - lo) // (HISTOGRAM_RANGES - 2) + 1
    place = _step(at, F.lit(lo), F.lit(width), F.lit(HISTOGRAM_RANGES - 2), first=-1) + 1
    histogram = {r[0]: r[1:] for r in
                 df.where(at.isNotNull()).groupBy(place.alias("_range"))
                 .agg(F.count("*"), F.min(at), F.max(at)).collect()}
    cuts, bucket, filled = [], 0, 0
    for i in range(HISTOGRAM_RANGES):
        rows, low, high = histogram.get(i, (0, 0, 0))
        parts = max(1, math.ceil(rows / rows_per_bucket))
        if filled and filled + rows > rows_per_bucket:
            bucket, filled = bucket + 1, 0
        cuts.append((bucket, low, (high - low) // parts + 1 if parts > 1 else 1, parts - 1))
        bucket, filled = bucket + parts - 1, rows if parts > 1 else filled + rows
    first, low, width, last = [
        F.get(F.split(F.lit(",".join(map(str, column))), ",").cast("array<long>"), place.cast("int"))
        for column in zip(*cuts)]
    return first + _step(at, low, width, last)


def _step(value: Column, low: Column, width: Column, last: Column, first: int = 0) -> Column:
    """Number of the ``width`` wide step above ``low`` that holds ``value``.  Values
    outside, such as rows added after the statistics were taken, go to ``first`` or ``last``."""
    steps = F.call_function("div", value - low, width)
    return F.least(F.greatest(steps, F.lit(first).cast("long")), last.cast("long"))


def keyed_running_sum(df: DataFrame, keys: list[str], order_cols: list[str],
                      value_col: str, bucket: Column, out_col: str,
                      distinct_rows: bool = False) -> DataFrame:
    """Adds ``out_col``: the sum of ``value_col`` over rows of the same key up to
    and including this one, in ``order_cols`` order.

    ``bucket`` must be non-decreasing in the order (see :func:`range_bucket`).
    Keys must not be NULL; order values must be unique within a key.  With
    ``distinct_rows`` identical rows (redelivered copies) count once; they
    share key and bucket, so they are removed inside the one shuffle the
    scan needs anyway.
    """
    b = "_scan_bucket"
    data = df.withColumn(b, bucket)
    if distinct_rows:
        data = data.repartition(*keys, b).distinct()
    w_local = (Window.partitionBy(*keys, b).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = data.withColumn("_local_sum", F.sum(value_col).over(w_local))
    # Summaries come from the windowed rows, which are already partitioned by
    # (key, bucket): no second scan and no second shuffle of the data.
    totals = local.groupBy(*keys, b).agg(F.sum(value_col).alias("_bucket_sum"))
    w_prior = (Window.partitionBy(*keys).orderBy(b)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (totals.withColumn("_offset", F.coalesce(F.sum("_bucket_sum").over(w_prior),
                                                       F.lit(0)))
               .drop("_bucket_sum"))
    out = local.join(offsets, [*keys, b], "inner")
    return (out.withColumn(out_col, (F.col("_local_sum") + F.col("_offset")).cast("long"))
            .drop("_local_sum", "_offset", b))


def keyed_lag(df: DataFrame, keys: list[str], order_cols: list[str],
              value_col: str, bucket: Column, out_col: str) -> DataFrame:
    """Adds ``out_col``: ``value_col`` of the previous row of the same key in
    ``order_cols`` order (NULL for the first row).

    The first row of each bucket takes the last value of the key's nearest
    earlier bucket.  Keys must not be NULL.
    """
    b = "_scan_bucket"
    data = df.withColumn(b, bucket)
    w_local = Window.partitionBy(*keys, b).orderBy(*order_cols)
    local = (data.withColumn("_prev", F.lag(value_col).over(w_local))
             .withColumn("_first", F.row_number().over(w_local) == 1))
    last = local.groupBy(*keys, b).agg(
        F.max(F.struct(*[F.col(c) for c in order_cols],
                       F.col(value_col).alias("_v"))).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy(b)
    carry = last.select(*keys, b, F.lag(F.col("_last._v")).over(w_b).alias("_carry"))
    out = local.join(carry, [*keys, b], "inner")
    return (out.withColumn(out_col, F.when(F.col("_first"), F.col("_carry"))
                           .otherwise(F.col("_prev")))
            .drop("_prev", "_first", "_carry", b))


def keyed_fill_forward(df: DataFrame, keys: list[str], order_cols: list[str],
                       value_col: str, bucket: Column, out_col: str) -> DataFrame:
    """Adds ``out_col``: the last non-NULL ``value_col`` of the same key at or
    before this row, in ``order_cols`` order (an as-of lookup).

    Rows that only look up carry a NULL ``value_col``; rows that set a value
    carry it (wrap a value that may itself be NULL, such as a delete, in a
    struct).  Each (key, bucket) is filled in its own task and seeded with the
    last value of the key's earlier buckets.  Keys must not be NULL.
    """
    b = "_scan_bucket"
    data = df.withColumn(b, bucket)
    w_local = (Window.partitionBy(*keys, b).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = data.withColumn("_fill", F.last(value_col, ignorenulls=True).over(w_local))
    last = (local.where(F.col(value_col).isNotNull()).groupBy(*keys, b)
            .agg(F.max(F.struct(*[F.col(c) for c in order_cols],
                                F.col(value_col).alias("_v"))).alias("_last")))
    # One summary row per (key, bucket), buckets holding only look-ups
    # included, so the seed is the last value of any earlier bucket.
    per_bucket = (local.select(*keys, b).distinct()
                  .join(last.select(*keys, b, F.col("_last._v").alias("_v")), [*keys, b], "left"))
    w_prior = (Window.partitionBy(*keys).orderBy(b)
               .rowsBetween(Window.unboundedPreceding, -1))
    seeded = per_bucket.select(*keys, b, F.last("_v", ignorenulls=True).over(w_prior)
                               .alias("_seed"))
    out = local.join(seeded, [*keys, b], "left")
    return (out.withColumn(out_col, F.coalesce(F.col("_fill"), F.col("_seed")))
            .drop("_fill", "_seed", b))
