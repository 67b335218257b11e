"""A Merkle tree over the rows of a table, kept as an append log in postorder.

Every group of rows (a language, say) has a tree of its own, and the roots of these
trees are the leaves of a top tree.  Up to ``WIDTH`` consecutive nodes have one parent.
A tree's nodes are logged in the order in which they are completed: children come
before their parent, so the log only ever grows.

Where a node stands in the log follows from the sizes of the subtrees before it
(:func:`log_position`).  So builders can work side by side: each takes an aligned
block of leaves, whose subtree is one unbroken piece of the log, and whoever proves
that a row belongs to the table knows where its siblings are without searching.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.session import ship_package, work_root

from .grouping import map_groups

#: Children of a node.
WIDTH = 8
#: Levels that one builder completes, so its block has ``WIDTH ** BLOCK_LEVELS`` nodes.
BLOCK_LEVELS = 4

#: A proof: for each level, the digests of the siblings before and after the node, joined.
PROOF = "array<struct<left:string,right:string>>"
LOG = "tree long, leaves long, level int, index long, last long, nodes array<string>"


def nodes_at(level: int, leaves):
    """Number of nodes of a level in a tree of ``leaves`` leaves."""
    return -(-leaves // WIDTH ** level)


def height(leaves: int) -> int:
    """Levels above the leaves."""
    level = 0
    while nodes_at(level, leaves) > 1:
        level += 1
    return level


def log_position(level: int, index, leaves: int):
    """Place in the log, from 0, of node ``index`` (a number or an array) of ``level``.

    Before it lie all nodes of its own and lower levels up to its last leaf, and
    those higher nodes whose leaves all come before its first.
    """
    end = np.minimum((index + 1) * WIDTH ** level, leaves)
    below = sum(nodes_at(low, end) for low in range(level + 1))
    return below - 1 + sum(index // WIDTH ** up for up in range(1, height(leaves) - level + 1))


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value is its UTF-8 length, a colon and its text, a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def number_leaves(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree`` (a number that rises with the group), ``leaves`` (rows of
    the group) and ``place`` (rank in the group, from 0).

    Rows are dealt by ranges, so a large group lies in many partitions; a table with
    one row for each partition and group turns local ranks into global ones.
    """
    sort = [F.asc_nulls_first(c) for c in (group, *order)]
    in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    dealt = (rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
             .withColumn("_part", F.spark_partition_id()).withColumn("_row", in_part).checkpoint())
    pieces = dealt.groupBy("_part", group).agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
    parts = pieces.groupBy("_part").agg(F.sum("_rows").alias("_rows"))
    parts = parts.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    whole = Window.partitionBy(group)
    first = F.min(F.col("_before") + F.col("_first")).over(whole)
    pieces = pieces.join(parts, "_part").select(
        F.col("_part").alias("_p"), F.col(group).alias("_g"), "_before", first.alias("tree"),
        F.sum("_rows").over(whole).alias("leaves"))
    return (dealt.join(pieces, (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g")))
            .select(*rows.columns, "tree", "leaves", (F.col("_before") + F.col("_row") - F.col("tree")).alias("place")))


def _block(level: int) -> Column:
    """One number for each aligned block of a tree's nodes; trees begin at different numbers."""
    size = WIDTH ** BLOCK_LEVELS
    return F.col("tree") + F.floor(F.col("place") / size) * size * WIDTH ** level


def _complete(nodes: DataFrame, base: int) -> DataFrame:
    """Log entries that builders add above (on level 0: from) the nodes of level ``base``."""
    def run(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        table = table.sort_by([("block", "ascending"), ("place", "ascending")])
        digests = table.column("digest").to_pylist()
        out: list[tuple] = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            tree, leaves, index = (table.column(c)[a].as_py() for c in ("tree", "leaves", "place"))
            levels = [digests[a:b]]
            for _ in range(min(BLOCK_LEVELS, height(leaves) - base)):
                low = levels[-1]
                levels.append([_digest("".join(low[i:i + WIDTH])) for i in range(0, len(low), WIDTH)])
            at = [log_position(base + up, index // WIDTH ** up + np.arange(len(level)), leaves)
                  for up, level in enumerate(levels)]
            if base:
                out += [(tree, leaves, base + up, index // WIDTH ** up + i, int(at[up][i]), [digest])
                        for up, level in enumerate(levels) if up for i, digest in enumerate(level)]
                continue
            order = np.argsort(np.concatenate(at), kind="stable").tolist()
            flat = [digest for level in levels for digest in level]
            top = len(levels) - 1
            out.append((tree, leaves, top, index // WIDTH ** top, int(at[-1][-1]), [flat[i] for i in order]))
        names = ["tree", "leaves", "level", "index", "last", "nodes"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.string())]
        return pa.record_batch([pa.array([row[i] for row in out], t) for i, t in enumerate(types)], names=names)

    rows = nodes.select("tree", "leaves", "place", "digest", _block(base).alias("block"))
    return map_groups(rows, "block", run, LOG)


def build_log(leaves: DataFrame) -> DataFrame:
    """The log of all trees, from rows of ``tree``, ``leaves``, ``place`` and ``digest``.

    An entry holds consecutive ``nodes``, of which the ``last`` one stands at that
    place of its tree's log and is node ``index`` of ``level``.
    """
    largest = leaves.agg(F.max("leaves")).first()[0] or 0
    log = new = _complete(leaves, 0).checkpoint()
    for base in range(BLOCK_LEVELS, height(largest), BLOCK_LEVELS):
        open_nodes = new.where((F.col("level") == base) & (F.col("leaves") > WIDTH ** base)).select(
            "tree", "leaves", F.col("index").alias("place"), F.element_at("nodes", -1).alias("digest"))
        new = _complete(open_nodes, base).checkpoint()
        log = log.unionByName(new)
    return log


def _roots(log: DataFrame) -> DataFrame:
    """``tree`` and ``digest`` of every root: the node that its tree's log ends with."""
    return log.groupBy("tree").agg(F.max_by(F.element_at("nodes", -1), "last").alias("digest"))


def _siblings_above(log: DataFrame) -> DataFrame:
    """For each block of leaves (``tree``, ``index``), the siblings on its way from the
    block's top node to the root: ``above``, sorted by level and index."""
    ship_package(log.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for tree, leaves, index in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for level in range(BLOCK_LEVELS, height(leaves)):
                    own = index // WIDTH ** (level - BLOCK_LEVELS)
                    first = own - own % WIDTH
                    out += [(tree, index, level, i < own, i, int(log_position(level, i, leaves)))
                            for i in range(first, min(first + WIDTH, nodes_at(level, leaves))) if i != own]
            yield pa.record_batch([pa.array([row[i] for row in out], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int64()))],
                names=["tree", "index", "level", "before", "sibling", "last"])

    blocks = log.where((F.col("level") == BLOCK_LEVELS) & (F.col("leaves") > WIDTH ** BLOCK_LEVELS))
    wanted = blocks.select("tree", "leaves", "index").mapInArrow(
        run, "tree long, index long, level int, before boolean, sibling long, last long")
    ends = log.select("tree", "last", F.element_at("nodes", -1).alias("digest"))
    return wanted.join(ends, ["tree", "last"]).groupBy("tree", "index").agg(
        F.sort_array(F.collect_list(F.struct("level", "sibling", "before", "digest"))).alias("above"))


def _prove(leaves: DataFrame, log: DataFrame, outer: DataFrame | None, keep: list[str]) -> DataFrame:
    """``keep`` of every leaf with its ``proof``; ``outer`` holds steps to add for each tree.

    The rows of a block meet the block's piece of the log, and take their siblings from
    the places that :func:`log_position` gives.
    """
    kept = leaves.select(*keep).schema

    def run(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        places, pieces = table.column("place"), table.column("nodes")
        rows: list[int] = []
        left: list[str] = []
        right: list[str] = []
        ends = [0]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            head = next(i for i in range(a, b) if pieces[i].is_valid)
            nodes, total = pieces[head].as_py(), table.column("leaves")[head].as_py()
            block = table.column("index")[head].as_py()
            top = table.column("level")[head].as_py()
            start = table.column("last")[head].as_py() + 1 - len(nodes)
            first = block * WIDTH ** top
            steps = []
            for level in range(top):
                low = first // WIDTH ** level
                count = min((block + 1) * WIDTH ** (top - level), nodes_at(level, total)) - low
                own = [nodes[i] for i in (log_position(level, low + np.arange(count), total) - start).tolist()]
                runs = ["".join(own[i:i + WIDTH]) for i in range(0, count, WIDTH)]
                steps.append([(runs[i // WIDTH][:i % WIDTH * 64], runs[i // WIDTH][i % WIDTH * 64 + 64:])
                              for i in range(count)])
            above: dict[int, list[str]] = {level: ["", ""] for level in range(BLOCK_LEVELS, height(total))}
            for node in table.column("above")[head].as_py() or []:
                above[node["level"]][not node["before"]] += node["digest"]
            shared = [*above.values(), *((s["left"], s["right"]) for s in table.column("outer")[head].as_py() or [])]
            for i, place in zip(range(a, b), places.slice(a, b - a).to_pylist()):
                if i == head:
                    continue
                path = [level[(place - first) // WIDTH ** up] for up, level in enumerate(steps)] + shared
                rows.append(i)
                left += [step[0] for step in path]
                right += [step[1] for step in path]
                ends.append(len(left))
        proof = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(left, pa.string()), pa.array(right, pa.string())], names=["left", "right"]))
        own = table.select(keep).take(pa.array(rows, pa.int64())).combine_chunks()
        return pa.record_batch([*(c.combine_chunks() for c in own.columns), proof], names=[*keep, "proof"])

    heads = log.where((F.col("level") == BLOCK_LEVELS) | (F.col("leaves") <= WIDTH ** BLOCK_LEVELS))
    heads = heads.join(_siblings_above(log), ["tree", "index"], "left")
    if outer is None:
        heads = heads.withColumn("outer", F.lit(None).cast(PROOF))
    else:
        heads = heads.join(outer.select("tree", F.col("proof").alias("outer")), "tree")
    heads = heads.withColumn("place", F.col("index") * WIDTH ** BLOCK_LEVELS)
    rows = leaves.select(_block(0).alias("block"), "place", *keep).unionByName(
        heads.select(_block(0).alias("block"), "leaves", "level", "index", "last", "nodes", "above", "outer"),
        allowMissingColumns=True)
    return map_groups(rows, "block", run, ", ".join(
        [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"proof {PROOF}"]))


def prove_rows(rows: DataFrame, group: str, order: list[str], digest: str = "digest") -> DataFrame:
    """Every row with the root of its group's tree, the root of all, and its proof.

    ``rows`` needs the column ``digest``, ``group`` and ``order``; inside a group the
    leaves are sorted by ``order``, groups by their value with null first.  Returns all
    columns of ``rows``, ``subroot``, ``root`` and ``proof``, from which
    :func:`root_of` works the root out again.

    Rows that are equal in ``order`` are sorted by their digests.  A tree of one leaf
    is that leaf, and its proof has no step in it.  An empty table gives no rows.
    """
    work_root(rows.sparkSession)
    own = [F.col(c).alias(f"_{i}") for i, c in enumerate(rows.columns)]
    names = {c: f"_{i}" for i, c in enumerate(rows.columns)}
    leaves = number_leaves(rows.select(*own), names[group], [*(names[c] for c in order), names[digest]])
    leaves = leaves.withColumn("digest", F.col(names[digest]))
    log = build_log(leaves)
    tops = number_leaves(_roots(log).select(F.lit(0).alias("_all"), F.col("tree").alias("_tree"), "digest"),
                         "_all", ["_tree"])
    top_log = build_log(tops)
    root = _roots(top_log).select(F.col("digest").alias("root"))
    outer = _prove(tops, top_log, None, ["_tree", "digest"]).select(F.col("_tree").alias("tree"), "digest", "proof")
    outer = outer.checkpoint()
    proved = _prove(leaves, log, outer, ["tree", *names.values()])
    # One row for each tree, and one in all.
    roots = outer.select("tree", F.col("digest").alias("subroot")).crossJoin(F.broadcast(root))
    return proved.join(roots, "tree").select(
        *[F.col(v).alias(k) for k, v in names.items()], "subroot", "root", "proof")


def root_of(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of a proof's siblings, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root and proof of every document, and whether tampering with a third of them shows.

    A tampered text has its A-Z in lower case; the original siblings then lead its
    digest to another root, unless the text had none of these letters.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    other = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    rows = docs.select("doc_id", "lang", row_digest(*other, F.col("text")).alias("leaf"),
                       F.when(tampered, row_digest(*other, lower)).alias("offered"))
    folded = root_of(F.coalesce("offered", "leaf"), F.col("proof"))
    return prove_rows(rows, "lang", ["doc_id"], "leaf").select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
