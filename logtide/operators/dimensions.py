"""Enriching facts with dimension tables.

A dimension is broadcast only when its row count is proven to be under a
limit; above it the join is an ordinary shuffle join, where adaptive query
execution can still split a hot key on the fact side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def fits_broadcast(dim: DataFrame, max_rows: int) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on: list[str] | str,
                   how: str = "inner", max_broadcast_rows: int | None = None) -> DataFrame:
    """Joins ``fact`` to ``dim`` on ``on``; broadcasts ``dim`` only below the limit."""
    if max_broadcast_rows is not None and fits_broadcast(dim, max_broadcast_rows):
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
