"""Interval joins: records match on an equal key and event times at most
``within`` apart, both ends inclusive, in either direction.

A join on the key alone would compare all pairs inside a key, and a hot key
(one ad shown everywhere) would land in one task.  Here both sides also
carry a time bucket of width ``within``: a left row sits in the bucket of
its time, a right row is copied into every bucket its ±within range
touches (two or three).  The equi-join is then on (key, bucket), so a task
only compares rows that are close in time, and every matching pair is found
in exactly one bucket: the left row's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_LB, _RB = "_ij_lbucket", "_ij_rbucket"


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def _floor_div(x: Column, w: int) -> Column:
    """Floor division of a long by a positive constant, exact for negatives."""
    return ((x - F.pmod(x, F.lit(w))) / F.lit(w)).cast("long")


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, within_seconds: float,
                  how: str = "inner", bucket_seconds: float | None = None,
                  also: Column | None = None) -> DataFrame:
    """Joins ``left`` and ``right`` where the keys are equal and
    ``|right_time - left_time| <= within_seconds``.

    ``how`` is ``inner``, ``left`` (every left row, right side NULL when it
    has no match) or ``full`` (also every unmatched right row, left side
    NULL).  ``bucket_seconds`` sets the time-bucket width (default: the
    window).  Column names of the two sides must not clash.  NULL keys never
    match.  ``also`` is a further condition on a pair, so that a left join keeps
    a row alone whose pairs all fail it; a full join takes none.
    """
    within_us = int(round(within_seconds * 1_000_000))
    width = int(round((bucket_seconds or within_seconds) * 1_000_000)) or 1
    if how == "full" and also is None:
        # Every left row with its matches (or alone), plus the right rows that
        # match nothing.  The second part is its own bucketed anti-join with
        # the roles swapped (right rows in one bucket, left keys and times
        # copied), so neither part has to be computed twice.
        matched = interval_join(left, right, left_key, right_key, left_time,
                                right_time, within_seconds, "left",
                                bucket_seconds=bucket_seconds)
        probe = left.select(F.col(left_key).alias("_ij_pkey"), F.col(left_time).alias("_ij_pts"))
        lonely = _bucketed(right, probe, right_key, "_ij_pkey", right_time, "_ij_pts",
                           within_us, width, "left_anti")
        return matched.unionByName(lonely, allowMissingColumns=True)
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported interval join type {how!r}")
    return _bucketed(left, right, left_key, right_key, left_time, right_time,
                     within_us, width, how, also)


def _bucketed(single: DataFrame, copied: DataFrame, single_key: str, copied_key: str,
              single_time: str, copied_time: str, within_us: int, width: int,
              how: str, also: Column | None = None) -> DataFrame:
    """``single`` rows sit in the bucket of their time; ``copied`` rows go to every
    bucket their ±within range touches; ``how`` keeps ``single`` rows whole."""
    lb = single.withColumn(_LB, _floor_div(_micros(single_time), width))
    r_us = _micros(copied_time)
    rb = copied.withColumn(
        _RB, F.explode(F.sequence(_floor_div(r_us - F.lit(within_us), width),
                                  _floor_div(r_us + F.lit(within_us), width))))
    cond = ((lb[single_key] == rb[copied_key]) & (lb[_LB] == rb[_RB])
            & (F.abs(F.unix_micros(rb[copied_time]) - F.unix_micros(lb[single_time]))
               <= F.lit(within_us)))
    if also is not None:
        cond = cond & also
    joined = lb.join(rb, cond, how)
    return joined.drop(_LB, _RB) if how != "left_anti" else joined.drop(_LB)
