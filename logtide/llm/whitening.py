"""Whitening of embeddings by a Golub-Kahan-Lanczos bidiagonalisation.

The rows, centred, are a tall matrix X that no machine holds.  Right vectors V live
here; left vectors U are as long as the table, so they are never stored but worked out
from X V wherever a task reads rows.  One pass over the table gives both products of a
step: the new left vectors X v with their overlaps with all earlier ones, and Xᵀu from
which the next right vectors follow.  Both sides are fully reorthogonalised.  When the
wanted directions no longer change, the singular vectors and values of the small matrix
UᵀXV give the components and their deviations.

Vectors are taken in blocks, because passes cost more than products: directions of
nearly equal deviation then need no more passes than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import ship_package, work_root

from .vectors import finite_vectors, for_each_length, matrix

#: Right vectors that each pass adds.
BLOCK = 16
#: Directions weaker than this share of the strongest one are taken for rounding errors.
ROUNDING = 1e-10


@dataclass(frozen=True)
class Whitening:
    """``count`` fitted vectors with their ``sums``; unit ``components`` (columns) with their
    ``variances``, strongest first; the ``total`` variance of all directions."""
    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``count`` times the distance from the mean, in whole numbers."""
        return self.count * vectors - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) / self.count @ self.components / np.sqrt(self.variances)


def _pack(fit: DataFrame) -> DataFrame:
    """One row per Arrow batch: distances from the smallest entries, in as few bytes as they need."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0), np.int64)
                low = x.min(axis=0)
                small = (x - low).astype(np.min_scalar_type(int((x - low).max())))
                yield pa.record_batch([pa.array([v], pa.binary()) for v in (low.tobytes(), small.tobytes())]
                                      + [pa.array([small.dtype.str])], names=["low", "rest", "kind"])

    return fit.mapInArrow(run, "low binary, rest binary, kind string")


def _total(packed: DataFrame, function: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``function(rows)`` over all rows.  Tasks add up their own rows; the sums of the
    tasks are added by entry in Spark, so that what arrives here does not grow with the table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for low, rest, dtype in zip(*(batch.column(i).to_pylist() for i in range(3))):
                first = np.frombuffer(low, np.int64)
                part = function(np.frombuffer(rest, dtype).reshape(-1, len(first)).astype(np.int64) + first)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array([total])], names=["part"])

    parts = packed.mapInArrow(run, f"part array<{kind}>")
    rows = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    return np.array([r["sum"] for r in rows])


def _basis(block: np.ndarray, scale: float) -> np.ndarray:
    """Orthonormal columns that span a block, without directions that are rounding errors."""
    left, sizes, _ = np.linalg.svd(block, full_matrices=False)
    return left[:, sizes > ROUNDING * scale]


def fit_whitening(packed: DataFrame, length: int, components: int, seed: int = 11) -> Whitening:
    """Fits to all packed rows; gives fewer components if the rows do not spread as far."""
    sums = _total(packed, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), "long")
    count, sums = int(sums[0]), sums[1:]
    right = np.linalg.qr(np.random.default_rng(seed).normal(size=(length, min(BLOCK, length))))[0]
    width = right.shape[1]
    to_left = np.zeros((0, 0))
    images = np.zeros((length, 0))
    while True:
        earlier = right.shape[1] - width

        def products(x: np.ndarray, right=right, to_left=to_left, earlier=earlier) -> np.ndarray:
            x = (count * x - sums) / count
            y = x @ right
            new, left = y[:, earlier:], y[:, :earlier] @ to_left
            return np.concatenate([p.ravel() for p in (x.T @ new, left.T @ new, new.T @ new)] + [[(x * x).sum()]])

        found = _total(packed, products)
        total = found[-1]
        back, overlap, gram = (part.reshape(-1, width) for part in np.split(
            found[:-1], np.cumsum([length * width, to_left.shape[1] * width])))
        # Left vectors of this block: orthogonal to the earlier ones, then to each other.
        squares, turn = np.linalg.eigh(gram - overlap.T @ overlap)
        turn = turn[:, squares > ROUNDING ** 1.5 * total] / np.sqrt(squares[squares > ROUNDING ** 1.5 * total])
        to_left = np.block([[to_left, -to_left @ overlap @ turn], [np.zeros((width, to_left.shape[1])), turn]])
        images = np.hstack([images, (back - images @ overlap) @ turn])
        left, sizes, rows = np.linalg.svd(images.T @ right, full_matrices=False)
        wanted = min(components, len(sizes))
        scale = np.sqrt(total) or 1.0
        rest = images @ left[:, :wanted] - (right @ rows[:wanted].T) * sizes[:wanted]
        new = images[:, images.shape[1] - turn.shape[1]:]
        for _ in range(2):
            new = new - right @ (right.T @ new)
        new = _basis(new, scale)[:, :length - right.shape[1]]
        enough = wanted == components and np.abs(rest).max(initial=0) <= 1e-13 * scale
        if enough or not new.shape[1]:
            break
        right, width = np.hstack([right, new]), new.shape[1]
    strong = sizes[:wanted] > ROUNDING * scale
    return Whitening(count, sums, (right @ rows[:wanted].T)[:, strong], sizes[:wanted][strong] ** 2 / count, total / count)


def identity_error(packed: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened fit list differs from the identity."""
    k = len(model.variances)
    if not k:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])

    found = _total(packed, products) / model.count
    mean = found[k * k:]
    return float(np.abs(found[:k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Vectors in the directions of largest variance, each scaled to variance one.

    ``vectors`` needs ``vec_id`` and ``embedding``, an array of whole numbers (embeddings
    on a grid), so that sums are exact in whatever order tasks end; other columns are
    ignored.  The fit covers every distinct vector once, so copies do not count twice.

    Returns for each row ``vec_id``, ``whitened`` (an array), ``n`` (fitted vectors),
    ``deviation`` (sum of squares of ``n`` times the distance from the mean), ``explained``
    (each component's share of the variance) and ``identity_error``.  Components have
    either sign, the same for all rows.

    Vectors that are null or empty or hold a null are left out.  Vectors of each length
    are fitted by themselves.  Where they spread in fewer directions than ``components``,
    the arrays are shorter; a single distinct vector has none.
    """
    work_root(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    schema = ("vec_id long, whitened array<double>, n long, deviation long, explained array<double>, "
              "identity_error double")

    def of_length(rows: DataFrame, length: int) -> DataFrame:
        packed = _pack(rows.select("embedding").distinct()).checkpoint()
        model = fit_whitening(packed, length, components)
        error = identity_error(packed, model)
        shares = model.variances / (model.total or 1.0)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = matrix(batch.column(1), np.int64)
                same = np.ones(len(x))
                yield pa.record_batch([
                    batch.column(0), pa.array(list(model.apply(x)), pa.list_(pa.float64())),
                    pa.array(np.full(len(x), model.count)), pa.array((model.centred(x) ** 2).sum(axis=1)),
                    pa.array([shares] * len(x), pa.list_(pa.float64())), pa.array(error * same)],
                    names=["vec_id", "whitened", "n", "deviation", "explained", "identity_error"])

        return rows.mapInArrow(run, schema)

    sound = finite_vectors(vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                                          F.col("embedding").cast("array<long>").alias("embedding")))
    found = for_each_length(sound, of_length)
    return vectors.sparkSession.createDataFrame([], schema) if found is None else found


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding, one row for each."""
    vectors = finite_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    # A grid of 1/64; the offset keeps all entries above zero.
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    white = whiten(vectors.select("vec_id", grid.alias("embedding")))
    return (white.select("vec_id", "n", "deviation", "identity_error", "explained", F.posexplode("whitened"))
            .select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", F.col("col").alias("whitened"),
                    F.get("explained", F.col("pos")).alias("explained"), "identity_error"))
