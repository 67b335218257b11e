"""Chained left interval joins: correlating a root stream with stage streams.

Each stage is matched against an anchor time.  With the moving anchor a
matched stage moves the anchor to the later of itself and the stage time, so
every hop may take up to the window; with ``anchor="root"`` every stage must
fall within the window of the root record itself.  A missing stage leaves
the anchor alone and does not block later stages.  Each matching record
gives its own path, so repeated stage records multiply paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from logtide.operators.interval_join import interval_join

ANCHOR = "_anchor"


@dataclass(frozen=True)
class Stage:
    """One stage stream: its rows, key column and event-time column."""
    rows: DataFrame
    key: str
    time: str


def chain_join(root: DataFrame, root_key: str, root_time: str, stages: list[Stage],
               within_seconds: float, anchor: str = "moving") -> DataFrame:
    """Left-joins ``root`` with each stage in turn; see the module docstring."""
    if anchor not in ("moving", "root"):
        raise ValueError("anchor is 'moving' or 'root'")
    path = root.withColumn(ANCHOR, F.col(root_time))
    for st in stages:
        path = interval_join(path, st.rows, root_key, st.key, ANCHOR, st.time,
                             within_seconds, "left")
        if anchor == "moving":
            path = path.withColumn(ANCHOR, F.when(F.col(st.time).isNotNull(),
                                                  F.greatest(ANCHOR, st.time))
                                   .otherwise(F.col(ANCHOR)))
        path = path.drop(st.key)
    return path.drop(ANCHOR)
