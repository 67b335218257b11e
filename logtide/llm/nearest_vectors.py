"""Nearest neighbours of many query vectors by cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform) turns
every unit vector, and the signed axis nearest to the result is its hash.  Several
hashes in a row name a bucket; each table has rotations of its own.  A query visits the
buckets whose axes lie nearest to its own turned vector, in all tables, and is compared
exactly with every vector there.

How many buckets that takes depends on the data: few where neighbours are close, most
of them where vectors are as good as random.  So the number is measured: the true
neighbours of a bounded sample of queries are found among all rows, and enough buckets
are visited to meet the wanted share of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.session import ship_package, work_root

from .grouping import map_groups
from .vectors import finite_vectors, for_each_length, matrix, unit

TABLES = 2
#: Share of true neighbours that the sampled queries must meet.
RECALL = 0.95
SAMPLE_QUERIES = 400
#: A table's buckets get another hash when they would hold more vectors than this.
BUCKET_ROWS = 100_000
#: Most buckets that a query visits in a table whose buckets have more than one hash.
MOST_PROBES = 4096
#: A bucket is compared in parts of at most about so many vectors and queries.
PART_ROWS, PART_QUERIES = 50_000, 10_000
#: Bounds of what a task holds while it ranks buckets and writes vectors to them.
PROBE_ENTRIES, WRITTEN_ROWS = 4_000_000, 50_000

_FOUND = "query_id long, vec_id long, score double"


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of every row; the length must be a power of two."""
    n, out, half = vectors.shape[1], vectors, 1
    while half < n:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), n)
        half *= 2
    return out / np.sqrt(n)


class CrossPolytope:
    """Buckets of unit vectors of one length in several tables of ``hashes`` hashes each."""

    def __init__(self, length: int, hashes: int, tables: int = TABLES, seed: int = 5):
        self.width = 1 << max(length - 1, 0).bit_length()
        self.tables, self.hashes = tables, hashes
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(tables, hashes, 3, self.width))
        self.buckets = (2 * self.width) ** hashes

    def _axes(self, points: np.ndarray, table: int, place: int) -> np.ndarray:
        """Nearness of each point to every signed axis after one pseudo-rotation."""
        turned = np.zeros((len(points), self.width))
        turned[:, :points.shape[1]] = points
        for signs in self.signs[table, place]:
            turned = hadamard(turned * signs)
        return np.concatenate([turned, -turned], axis=1)

    def bucket(self, points: np.ndarray, table: int) -> np.ndarray:
        found = np.zeros(len(points), dtype=np.int64)
        for place in range(self.hashes):
            found = found * 2 * self.width + self._axes(points, table, place).argmax(axis=1)
        return found

    def probes(self, points: np.ndarray, table: int, most: int) -> np.ndarray:
        """The ``most`` buckets nearest to each point, nearest first."""
        wide = min(most, 2 * self.width) * 2 * self.width if self.hashes > 1 else 2 * self.width
        step = max(1, PROBE_ENTRIES // wide)
        if len(points) > step:
            return np.concatenate([self.probes(points[i:i + step], table, most) for i in range(0, len(points), step)])
        names = np.zeros((len(points), 1), dtype=np.int64)
        nearness = np.zeros((len(points), 1))
        for place in range(self.hashes):
            axes = self._axes(points, table, place)
            nearness = (nearness[:, :, None] + axes[:, None]).reshape(len(points), -1)
            names = (names[:, :, None] * 2 * self.width + np.arange(2 * self.width)).reshape(len(points), -1)
            order = np.argsort(-nearness, axis=1, kind="stable")[:, :most]
            nearness, names = (np.take_along_axis(x, order, axis=1) for x in (nearness, names))
        return names


def _few_copies(ids: np.ndarray, vectors: np.ndarray, keep: int) -> np.ndarray:
    """Rows without those copies of one vector that ``keep`` copies with smaller ids precede:
    they are in nobody's list of fewer neighbours."""
    if not len(ids):
        return np.zeros(0, dtype=np.int64)
    rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
    _, kind = np.unique(rows, return_inverse=True)
    order = np.lexsort([ids, kind])
    kind = kind[order]
    first = np.searchsorted(kind, kind)
    return np.sort(order[np.arange(len(order)) - first < keep])


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query and row index and cosine of each query's ``k`` best rows, ties to the smaller id.

    Both sides are unit vectors.  Products of matrices round by position, so rows near
    the last place are scored again, each in the same way.
    """
    out = []
    for start in range(0, len(queries), 256):
        near = queries[start:start + 256] @ vectors.T
        near[query_ids[start:start + 256, None] == ids] = -np.inf
        last = -np.partition(-near, k - 1, axis=1)[:, k - 1:k] if near.shape[1] > k else np.full((len(near), 1), -2.0)
        row, column = np.nonzero(near >= np.maximum(last, -2.0) - 1e-12)
        score = np.einsum("ij,ij->i", queries[start + row], vectors[column])
        order = np.lexsort([ids[column], -score, row])
        row, column, score = row[order], column[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append((start + row[best], column[best], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of the rows found for each query, with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _probes_needed(members: DataFrame, queries: DataFrame, index: CrossPolytope, most: int, k: int,
                   recall: float) -> int:
    """Buckets to visit in each table so that a sample of queries meets its true neighbours."""
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_QUERIES).toPandas()
    asked, points = sample["vec_id"].to_numpy(), unit(np.stack(sample["embedding"].to_list()).astype(np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = [index.probes(points, table, most) for table in range(index.tables)]
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), unit(matrix(batch.column(1)))
            row, column, score = best_matches(asked, points, ids, vectors, k)
            visit = np.full(len(row), most)
            for table, order in enumerate(orders):
                hit = order[row] == index.bucket(vectors, table)[column][:, None]
                visit = np.where(hit.any(axis=1), np.minimum(visit, hit.argmax(axis=1) + 1), visit)
            yield pa.record_batch([pa.array(x) for x in (asked[row], ids[column], score, visit)],
                                  names=["query_id", "vec_id", "score", "visit"])

    found = _top(members.mapInArrow(run, f"{_FOUND}, visit long"), k)
    return found.agg(F.percentile("visit", recall)).first()[0]


def _search(members: DataFrame, queries: DataFrame, index: CrossPolytope, probes: int, k: int) -> DataFrame:
    """The best ``k`` rows of every visited bucket for each query, at least."""
    kind = members.schema["embedding"].dataType.simpleString()

    def hashed(side: int, whole: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = max(1, WRITTEN_ROWS // (probes if side else 1))
            for batch in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
                if not side:
                    batch = batch.take(pa.array(_few_copies(batch.column(0).to_numpy(), matrix(batch.column(1)), k + 1)))
                points = unit(matrix(batch.column(1)))
                for table in range(index.tables):
                    found = index.probes(points, table, probes) if side else index.bucket(points, table)[:, None]
                    columns = [pa.array(found.ravel() * index.tables + table)]
                    if whole:
                        row = pa.array(np.repeat(np.arange(len(points)), found.shape[1]))
                        columns += [c.take(row) for c in batch.columns]
                    yield pa.record_batch(columns, names=["bucket", "vec_id", "embedding"][:len(columns)])

        schema = f"bucket long, vec_id long, embedding {kind}" if whole else "bucket long"
        return (queries if side else members).mapInArrow(run, schema).withColumn("asks", F.lit(bool(side)))

    # Large buckets are cut on both sides, and every part of one side meets every part of the other.
    sizes = hashed(0, False).unionByName(hashed(1, False)).groupBy("bucket").agg(
        F.ceil(F.count_if(~F.col("asks")) / PART_ROWS).alias("parts"),
        F.ceil(F.count_if("asks") / PART_QUERIES).alias("query_parts"))
    sizes = sizes.where((F.col("parts") > 0) & (F.col("query_parts") > 0))
    own = F.pmod(F.xxhash64("vec_id"), F.when(F.col("asks"), F.col("query_parts")).otherwise(F.col("parts")))
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("asks"), F.col("parts")).otherwise(F.col("query_parts")) - 1)
    rows = (hashed(0, True).unionByName(hashed(1, True)).join(sizes, "bucket")
            .select("bucket", "asks", "vec_id", "embedding", own.alias("own"), F.explode(others).alias("other")))
    pair = F.when(F.col("asks"), F.struct(F.col("other").alias("a"), F.col("own").alias("b"))).otherwise(
        F.struct(F.col("own").alias("a"), F.col("other").alias("b")))
    rows = rows.select(F.xxhash64("bucket", pair).alias("part"), "asks", "vec_id", "embedding")

    def compare(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy()
        vectors = matrix(table.column("embedding"))
        points = unit(vectors)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            asked, there = a + np.flatnonzero(asks[a:b]), a + np.flatnonzero(~asks[a:b])
            there = there[_few_copies(ids[there], vectors[there], k + 1)]
            if len(asked) and len(there):
                row, column, score = best_matches(ids[asked], points[asked], ids[there], points[there], k)
                found.append((ids[asked][row], ids[there][column], score))
        return pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    return map_groups(rows, "part", compare, _FOUND)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``.

    Both tables need ``vec_id`` (an integer) and ``embedding`` (an array of numbers);
    other columns are ignored.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the cosine in double precision.  Ties go to the smaller ``vec_id``; rows with
    the query's own ``vec_id`` are left out.  Of the true neighbours about ``recall`` are
    found.  A query with fewer than ``k`` rows in its buckets is compared with all rows.

    Vectors that are null, empty or all zero or hold a null or a number that is not finite
    take no part, nor do rows without ``vec_id``.  Repeated rows of ``vectors`` count once.
    Vectors are compared with those of their own length.
    """
    spark = vectors.sparkSession
    work_root(spark)
    ship_package(spark)

    def usable(rows: DataFrame) -> DataFrame:
        rows = finite_vectors(rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"))
        return rows.where(F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0))

    asked = usable(queries)

    def of_length(members: DataFrame, length: int) -> DataFrame:
        own = asked.where(F.size("embedding") == length)
        there = members.count()
        width = 2 * CrossPolytope(length, 1).width
        hashes = 2 if there > BUCKET_ROWS * width else 1
        index = CrossPolytope(length, hashes)
        if own.isEmpty():
            return spark.createDataFrame([], f"{_FOUND}, rank int")
        probes = _probes_needed(members, own, index, min(index.buckets, MOST_PROBES), k, recall)
        if hashes > 1 and (probes or 0) >= MOST_PROBES:
            # Neighbours too far apart for fine buckets: coarse ones can all be visited.
            index = CrossPolytope(length, 1)
            probes = _probes_needed(members, own, index, index.buckets, k, recall)

        def search(some: DataFrame, visit: int) -> DataFrame:
            # Both tables and several rows of one id may give the same neighbour.
            found = _search(members, some, index, visit, k).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            return _top(found, k).checkpoint()

        found = search(own, int(np.ceil(probes or 1)))
        full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
        short = own.join(full, "vec_id", "left_anti")
        if short.isEmpty():
            return found
        index = CrossPolytope(length, 1, tables=1)
        return found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(
            search(short, index.buckets))

    found = for_each_length(usable(vectors), of_length)
    if found is None:
        found = spark.createDataFrame([], f"{_FOUND}, rank int")
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every 50th one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
