"""Packs tokenised documents into as few fixed-length sequences as it can.

Only the number of pieces of each length matters to a packing, so the plan is
made from that histogram, whose size is bounded by the sequence length:

1. Long pieces are sorted and cut into groups of equal count; every length in a
   group is rounded up to the group's largest.
2. Configurations of few sizes that fill a sequence best are chosen one after
   the other, each used as often as its groups allow.
3. Actual lengths take the places of the rounded ones.
4. Short pieces go, longest first, where they fit best.

The plan lists, for each run of pieces of one length, the sequences and the
offset they take.  Pieces are numbered within their length and joined to it.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.session import work_root

from .bpe import load_encoder
from .text_batches import map_texts

GROUPS = 250


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as runs of at most ``capacity`` tokens, with a checksum of their ids.

    Each document's ids are followed by ``end_id``.  Longer ones are cut so that
    every piece but the first is full.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, columns = [], ([], [], [], [])
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for row, found in enumerate(load_encoder(tokenizer).encode_batch(texts)):
            ids = np.append(found, end_id).astype("<u4")
            starts = range((len(ids) - 1) % capacity + 1 - capacity, len(ids), capacity)
            for piece, start in enumerate(starts):
                begin, end = max(start, 0), start + capacity
                owner.append(row)
                for column, value in zip(columns, (piece, begin, end - begin, zlib.crc32(ids[begin:end]))):
                    column.append(value)
        return pa.record_batch(
            [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(columns[0], pa.int32()),
             *(pa.array(c, pa.int64()) for c in columns[1:])],
            names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select("doc_id", "text")
    return map_texts(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, "
                                "start long, length long, ids_crc32 long")


def _best_fill(capacity: int, sizes: list[int], counts: list[int]) -> list[int]:
    """Indices of items that fill ``capacity`` as far as possible, largest first on ties."""
    reached = np.zeros(capacity + 1, dtype=bool)
    reached[0] = True
    by = np.full(capacity + 1, -1, dtype=np.int64)
    for i, (size, count) in enumerate(zip(sizes, counts)):
        for _ in range(min(count, capacity // size)):
            new = np.zeros_like(reached)
            new[size:] = reached[:-size]
            new &= ~reached
            if not new.any():
                break
            by[new] = i
            reached |= new
        if reached[capacity]:
            break
    at, items = int(np.flatnonzero(reached)[-1]), []
    while at:
        items.append(int(by[at]))
        at -= sizes[by[at]]
    return items


def _configurations(groups: list[tuple[int, int]], capacity: int) -> list[tuple[list[int], int]]:
    """Group indices that share a sequence, and how many sequences do so."""
    left, out = [count for _, count in groups], []
    for g, (size, _) in enumerate(groups):
        while left[g]:
            left[g] -= 1
            usable = [i for i in range(g, len(groups)) if left[i] and groups[i][0] <= capacity - size]
            chosen = [g] + [usable[i] for i in _best_fill(
                capacity - size, [groups[i][0] for i in usable], [left[i] for i in usable])]
            left[g] += 1
            times = min(left[i] // chosen.count(i) for i in set(chosen))
            for i in chosen:
                left[i] -= times
            out.append((chosen, times))
    return out


def plan_packing(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    Each row places ``n`` pieces of one ``length``, numbered from ``first``,
    at ``offset`` in the sequences from ``sequence`` on.
    """
    long = sorted(((n, c) for n, c in histogram.items() if c and n > capacity // 8), reverse=True)
    share = max(1, -(-sum(c for _, c in long) // GROUPS))
    groups: list[list[list[int]]] = []
    room = 0
    for length, count in long:
        while count:
            if not room:
                groups.append([])
                room = share
            take = min(room, count)
            groups[-1].append([length, take])
            count, room = count - take, room - take
    # Sequences alike in their lengths are one entry: (lengths, how many).
    free: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for chosen, times in _configurations([(g[0][0], sum(c for _, c in g)) for g in groups], capacity):
        while times:
            same = times
            for i in set(chosen):
                same = min(same, max(1, groups[i][0][1] // chosen.count(i)))
            lengths: list[int] = []
            if any(groups[i][0][1] < chosen.count(i) for i in set(chosen)):
                same = 1
            for i in chosen:
                need = same
                lengths.append(groups[i][0][0])
                groups[i][0][1] -= need
                if not groups[i][0][1]:
                    groups[i].pop(0)
            free[capacity - sum(lengths)].append((tuple(lengths), same))
            times -= same
    for length in range(capacity // 8, 0, -1):
        count = histogram.get(length, 0)
        while count:
            rest = next((r for r in range(length, capacity + 1) if free[r]), None)
            if rest is None:
                fits = min(capacity // length, count)
                free[capacity - fits * length].append(((length,) * fits, count // fits))
                count %= fits
                continue
            lengths, same = free[rest].pop()
            used = min(same, count)
            free[rest - length].append((lengths + (length,), used))
            if same > used:
                free[rest].append((lengths, same - used))
            count -= used
    rows, given, sequence = [], dict.fromkeys(histogram, 0), 0
    for entries in free:
        for lengths, same in entries:
            offset = 0
            for length in lengths:
                rows.append((length, given[length], same, sequence, offset))
                given[length] += same
                offset += length
            sequence += same
    return pd.DataFrame(rows, columns=["length", "first", "n", "sequence", "offset"], dtype="int64")


def number_within(pieces: DataFrame, rows_per_part: int = 50_000) -> DataFrame:
    """Adds ``number``: 0, 1, 2... within each length, without gaps.

    Pieces of one length are dealt into parts by a hash, so that a length that
    many pieces share is numbered by several tasks.
    """
    parts = pieces.count() // rows_per_part + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("length", "part").agg(F.count("*").alias("size"))
               .select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (dealt.withColumn("place", F.row_number().over(order) - 1)
            .join(offsets, ["length", "part"])
            .withColumn("number", F.col("before") + F.col("place"))
            .drop("part", "place", "before"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: what it holds and its place in a sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A null text
    is empty and takes one token, its end.  Repeated rows are packed each, and
    an empty table gives no rows.  ``tokenizer`` is the path of a byte-level BPE
    file that every executor can read.
    """
    spark = docs.sparkSession
    work_root(spark)
    # Written once: tokenising again would cost more than reading the numbers back.
    pieces = token_pieces(docs, tokenizer, capacity, end_id).checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_packing(histogram, capacity),
                                 "length long, first long, n long, sequence long, offset long")
    numbered = number_within(pieces).alias("p")
    # The plan has at most some ten thousand rows, whatever the number of pieces.
    here = ((F.col("p.length") == F.col("q.length")) & (F.col("number") >= F.col("first"))
            & (F.col("number") < F.col("first") + F.col("n")))
    return numbered.join(F.broadcast(plan.alias("q")), here).select(
        "doc_id", "piece", "start", "p.length", "ids_crc32",
        (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), path)
