"""Comparing the members of many small groups, and joining links to components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import ship_package, work_root


def map_groups(rows: DataFrame, key: str, function: Callable[[pa.Table, np.ndarray], pa.RecordBatch],
               schema: str) -> DataFrame:
    """Applies ``function`` to tables that hold whole groups of equal ``key``.

    ``function`` gets the rows sorted by key and the position where each group
    begins, with the number of rows as the last entry.  One call serves many
    small groups.  A group must fit in a task's memory.
    """
    ship_package(rows.sparkSession)

    def bounds(table: pa.Table) -> np.ndarray:
        keys = table.column(key).to_numpy()
        return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            begin = bounds(pa.Table.from_batches([batch]))[-2]
            same = held and held[-1].column(key)[-1].as_py() == batch.column(key)[-1].as_py()
            if same:
                held.append(batch)
                continue
            # The last group may go on in the next batch.
            whole = pa.Table.from_batches([*held, batch.slice(0, begin)]).combine_chunks()
            if whole.num_rows:
                yield function(whole, bounds(whole))
            held = [batch.slice(begin)]
        if held:
            whole = pa.Table.from_batches(held).combine_chunks()
            yield function(whole, bounds(whole))

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index linked to each of ``n`` items, over links ``a[i]`` to ``b[i]``."""
    roots = np.arange(n)
    while True:
        low = np.minimum(roots[a], roots[b])
        new = roots.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, roots):
            return roots
        roots = new


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest id reachable) of every linked id.

    ``links`` has the columns ``a`` and ``b``.  Alternates two steps until every
    node is linked to its component's smallest id alone: each node links its
    larger neighbours, then its smaller ones, to the smallest neighbour.  The
    links are written to the checkpoint folder after each round.
    """
    work_root(links.sparkSession)

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first())

    now = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
           .where(F.col("u") != F.col("v")).distinct().checkpoint())
    seen = state(now)
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.withColumnRenamed("m", "v")))
        now = small.where(F.col("u") != F.col("v")).distinct().checkpoint()
        was, seen = seen, state(now)
        if was == seen:
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
