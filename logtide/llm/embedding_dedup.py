"""Near-duplicate vectors by cosine, compared within cells of a spherical k-means.

Every vector belongs to the cell of its nearest centre, and also visits all
cells across whose border a close neighbour can lie, so no link is lost.  Cells are cut into
blocks, and each pair of blocks is one matrix product in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import ship_package, work_root

from .grouping import components, local_roots, map_groups
from .vectors import for_each_length

#: Members for which a table gets another cell, and the most cells: a vector may visit all of
#: them, so their number also bounds how often it is copied.
CELL_ROWS, MOST_CELLS = 1000, 64
#: Members and visitors of a cell that one task compares.
HOME_ROWS, VISITOR_ROWS = 10_000, 40_000
#: Rows that a batch of placed vectors may have, and pairs whose cosine is held at once.
PLACED_ROWS, HELD_PAIRS = 100_000, 4_000_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Unit centres of a spherical k-means; an empty cell keeps its centre."""
    rng = np.random.default_rng(seed)
    points = _unit(vectors)
    centres = points[rng.choice(len(points), min(cells, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        held, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(points[order], first, axis=0)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres[held] = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres[held])
    return centres


def placed_batches(batches: Iterable[pa.RecordBatch], centres: np.ndarray, reach: float) -> Iterator[pa.RecordBatch]:
    """Each vector in its home cell and in the earlier cells that it visits.

    However many cells a vector visits, no batch has more than ``PLACED_ROWS`` rows.
    """
    gaps = np.linalg.norm(centres[:, None] - centres, axis=2)
    np.fill_diagonal(gaps, 1)
    most = max(1, PLACED_ROWS // len(centres))
    for batch in (whole.slice(i, most) for whole in batches for i in range(0, whole.num_rows, most)):
        points = _unit(batch.column(2).flatten().to_numpy().astype(np.float64).reshape(-1, centres.shape[1]))
        near = points @ centres.T
        home = near.argmax(axis=1)
        # Distance from the border between the home cell and each other cell.
        inside = (near[np.arange(len(home)), home][:, None] - near) / gaps[home]
        earlier = np.arange(len(centres)) < home[:, None]
        row, cell = np.nonzero((inside <= reach) & earlier | (np.arange(len(centres)) == home[:, None]))
        yield pa.record_batch([pa.array(cell, pa.int64()), pa.array(cell == home[row]),
                               *(batch.column(i).take(pa.array(row)) for i in range(3))],
                              names=["cell", "home", "vec_id", "copies", "embedding"])


def _in_cells(rows: DataFrame, centres: np.ndarray, reach: float) -> DataFrame:
    ship_package(rows.sparkSession)
    kind = rows.schema["embedding"].dataType.simpleString()
    return rows.select("vec_id", "copies", "embedding").mapInArrow(
        lambda batches: placed_batches(batches, centres, reach), f"cell long, home boolean, vec_id long, copies long, embedding {kind}")


def _in_blocks(placed: DataFrame) -> DataFrame:
    """Each vector in the blocks where it is compared, on the left or the right side.

    Members of a cell meet each other and the cell's visitors; visitors do not
    meet.  A block that only has a left side is compared with itself.
    """
    sizes = placed.groupBy("cell").agg(
        F.ceil(F.sum(F.col("home").cast("int")) / HOME_ROWS).alias("homes"),
        F.ceil(F.sum((~F.col("home")).cast("int")) / VISITOR_ROWS).alias("chunks"))
    homes, chunks, hashed = F.col("homes"), F.col("chunks"), F.xxhash64("vec_id")
    block, chunk = F.pmod(hashed, homes), F.pmod(hashed, chunks)

    def numbers(n):
        return F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.expr("cast(array() as array<long>)"))

    def meet(pair, right):
        return F.struct(pair.alias("pair"), right.alias("right"))

    member = F.concat(
        F.transform(numbers(homes), lambda x: meet(F.least(block, x) * homes + F.greatest(block, x), block > x)),
        F.transform(numbers(chunks), lambda x: meet(homes * homes + block * chunks + x, F.lit(False))))
    visitor = F.transform(numbers(homes), lambda x: meet(homes * homes + x * chunks + chunk, F.lit(True)))
    # One row per cell: their number is bounded by the sample that gave the centres.
    return (placed.join(F.broadcast(sizes), "cell")
            .withColumn("meets", F.explode(F.when(F.col("home"), member).otherwise(visitor)))
            .select(F.xxhash64("cell", "meets.pair").alias("pair"), "meets.right", "vec_id", "copies", "embedding"))


def _compare(blocks: DataFrame, similarity: float) -> DataFrame:
    """``a``, ``b``, ``n``: ``a`` has ``n`` links in a block; the ``b`` connect all links."""
    def run(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        side = table.column("right").to_numpy()
        points = _unit(table.column("embedding").combine_chunks().flatten().to_numpy()
                       .astype(np.float64).reshape(len(ids), -1))
        found = [np.zeros((3, 0), dtype=np.int64)]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            right = np.flatnonzero(side[a:b])
            left = np.flatnonzero(~side[a:b])
            itself = not len(right)
            right = left if itself else right
            roots, weight, links = np.arange(b - a), copies[a:b], np.zeros(b - a)
            others, step = points[a + right].T, max(1, HELD_PAIRS // len(right))
            for first in range(0, len(left), step):
                x, y = np.nonzero(points[a + left[first:first + step]] @ others >= similarity)
                x, y = left[first + x], right[y]
                if itself:
                    x, y = x[x < y], y[x < y]
                if len(x):
                    links += np.bincount(x, weight[y], b - a) + np.bincount(y, weight[x], b - a)
                    known = np.flatnonzero(roots != np.arange(b - a))
                    roots = local_roots(b - a, np.concatenate([x, known]), np.concatenate([y, roots[known]]))
            some = np.flatnonzero(links)
            found.append(np.stack([ids[a:b][some], ids[a:b][roots[some]], links[some].astype(np.int64)]))
        out = np.concatenate(found, axis=1)
        return pa.record_batch([pa.array(x) for x in out], names=["a", "b", "n"])

    return map_groups(blocks, "pair", run, "a long, b long, n long")


def near_vectors(vectors: DataFrame, similarity: float = 0.9, sample_rows: int = 20_000) -> DataFrame:
    """Vectors linked by a cosine of at least ``similarity``, and their groups.

    ``vectors`` needs ``vec_id`` (an integer) and ``embedding`` (an array of
    numbers); other columns are ignored.  The cells are fitted to at most
    ``sample_rows`` vectors; every vector is compared.  Returns one row per
    input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept``.

    Vectors that are null, empty or all zero, or hold a null or a number that is
    not finite, are linked with nothing.  Vectors are compared with those of their own length.  Rows without ``vec_id``
    have no component and are kept.
    """
    spark = vectors.sparkSession
    work_root(spark)
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = given.where(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    classes = sound.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    classes_by_id = classes.select(F.col("first").alias("vec_id"), "copies", "embedding")
    # How far inside its cell a vector may lie and still have a neighbour outside: the
    # sine of the widest angle between neighbours, whichever way they lie, and rounding.
    reach = np.sqrt(1 - max(similarity, 0) ** 2) + 1e-9

    def of_length(rows: DataFrame, length: int) -> DataFrame:
        sample = rows.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("embedding").toPandas()["embedding"]
        cells = min(max(1, rows.count() // CELL_ROWS), MOST_CELLS)
        centres = fit_centres(np.stack(sample.to_list()).astype(np.float64), cells)
        return _compare(_in_blocks(_in_cells(rows, centres, reach)), similarity).checkpoint()

    links = for_each_length(classes_by_id, of_length)
    if links is None:
        return given.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    named = sound.join(classes, "embedding").select("vec_id", "first", "copies")
    copies = named.where(F.col("vec_id") != F.col("first")).select(F.col("vec_id").alias("a"), F.col("first").alias("b"))
    groups = components(links.select("a", "b").unionByName(copies)).withColumnRenamed("node", "vec_id")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    direct = named.join(counts, "first", "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")).dropDuplicates(["vec_id"])
    component = F.coalesce("component", "vec_id")
    return given.select("vec_id").join(direct, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
