"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Each document has a signature of minwise tokens.  In every tree it goes to the node of
one of its tokens.  Small nodes are compared exhaustively.  The documents of a large node
branch on: the node chooses another token, and those that share it too meet in a child.
Independent trees make up for the tokens in which two similar documents differ.

Groups of near copies stay together however far they branch, so comparing all their
members would cost the square of their size.  Nodes that are large after two tokens are
therefore also dealt into blocks, with a few leaders in every block.  Members very close
to the first leader are close to each other too: each is compared with the leader, and
a few of them stand for the others when a less similar document looks for a link.  So a
group costs as many comparisons as it has members.

This shortcut joins most of a group, but may miss a link.  Where a node is still large at
the end of its path, its documents are therefore compared once more: every one with all
those that no link has joined to it so far, in cells that each hold a part of the node.

Comparing happens twice: signatures first pick clusters that may hold links,
then the full shingle sets of those documents decide.  Documents with equal
sets are compared once, as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import work_root

from .grouping import components, local_roots, map_groups
from .text_batches import map_texts
from .word_hashes import Words, mix

TOKENS = 64
#: Independent trees.  Two documents of similarity ``s`` share a node after ``k`` tokens in
#: none of them with a chance of ``(1 - s ** k) ** TREES``.
TREES = 10
#: Most tokens on a path, and after how many of them a large node is dealt into blocks.
LEVELS, DEALT_LEVEL = 4, 2
#: Documents that are compared exhaustively.
NODE_ROWS = 300
#: Expected number of leaders, who are in every block of a node.
LEADERS = 8
#: Members close to the leader that stand for the others in the eyes of one document.
PARTNERS = 4
#: Documents on each side of a cell, in which those of different components are compared.
CELL_ROWS = 500

_MULTIPLIERS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct fingerprints of each text's runs of ``size`` words.

    A text of fewer words has one shingle, all its words; one without words none.
    """
    words = Words(texts, lower=True)
    at, hashes = words.run_hashes(size)
    cuts = np.searchsorted(at, words.first).tolist()
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]
    for row in np.flatnonzero((words.counts() > 0) & (words.counts() < size)).tolist():
        whole = words.hashes[words.first[row]:words.first[row + 1]]
        sets[row] = mix(np.array([len(whole)], np.uint64) + mix(whole * _MULTIPLIERS[:len(whole)]).sum())
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """``TOKENS`` minwise tokens for every non-empty set, in 32 bits."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    return np.stack([np.minimum.reduceat((joined * m) >> np.uint64(32), starts) for m in _MULTIPLIERS],
                    axis=1).astype(np.uint32)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column(1), size)
        full = [i for i, s in enumerate(sets) if len(s)]
        tokens: list = [None] * len(sets)
        content: list = [None] * len(sets)
        for i, row in zip(full, signatures([sets[i] for i in full]).view(np.int32) if full else ()):
            tokens[i] = row
            content[i] = np.array([sets[i].sum(), mix(sets[i]).sum()], np.uint64).tobytes()
        return pa.record_batch(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(content, pa.binary()),
             pa.array(tokens, pa.list_(pa.int32()))], names=["doc_id", "n_shingles", "content", "tokens"])

    return map_texts(docs, run, "doc_id long, n_shingles long, content binary, tokens array<int>")


def _by_id(rows: DataFrame) -> DataFrame:
    """``rows`` dealt by ``doc_id``.  Once cached they stay so, and joins on it do not move them."""
    # A given number of partitions is never changed, so that both sides of a join agree.
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")


def _deal(rows: DataFrame, group: str) -> DataFrame:
    """``node`` and ``doc_id``: groups with more than ``NODE_ROWS`` rows cut into blocks.

    ``rows`` has ``doc_id``, ``group`` and its ``size``.  A member is in one block, but
    those with the smallest hashes are leaders and in all of them; ``leader`` is their hash.
    """
    weight = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    blocks = F.ceil(F.col("size") / NODE_ROWS)
    leads = (F.col("size") > NODE_ROWS) & (weight < F.lit(2.0 ** 63 * LEADERS) / F.col("size"))
    own = F.array(F.pmod(F.xxhash64("doc_id", group), blocks))
    return (rows.select("doc_id", group, F.when(leads, weight).alias("leader"),
                        F.explode(F.when(leads, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(own)).alias("block"))
            .select("doc_id", F.xxhash64(group, "block").alias("node"), "leader"))


def _nodes(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node``, ``doc_id`` and ``leader``: documents to compare with each other.

    Then ``node`` and ``doc_id`` of the nodes that are large at the end of their paths.
    """
    found = None
    # The first token differs from tree to tree; the node chooses the later ones.
    rows = members.select("doc_id", F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token")).select(
        "doc_id", F.xxhash64("tree", "token").alias("node"))
    for level in range(1, LEVELS + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("size")).where(F.col("size") > 1)
        rows = rows.join(sizes, "node").checkpoint()
        large = F.col("size") > NODE_ROWS
        ready = _deal(rows if level == DEALT_LEVEL else rows.where(~large), "node")
        found = ready if found is None else found.unionByName(ready)
        rows = rows.where(large)
        if level == LEVELS or rows.isEmpty():
            return found, rows.select("node", "doc_id")
        chosen = F.get("tokens", (F.pmod(F.xxhash64("node"), F.lit(TOKENS - TREES)) + TREES).cast("int"))
        rows = rows.join(members, "doc_id").select("doc_id", F.xxhash64("node", chosen).alias("node"))


def _cells(rest: DataFrame, joined: DataFrame) -> DataFrame:
    """``node``, ``doc_id`` and ``component``: cells of the nodes ``rest``, in which every two
    documents of a node meet that are not in one component of ``joined``.

    The members of a node's largest component do not meet each other, so a group that is
    joined already costs as many comparisons as it has members for each document outside.
    """
    rows = rest.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "node", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    parts = rows.groupBy("node", "component").agg(F.count("*").alias("inside"))
    open_nodes = parts.groupBy("node").agg(
        F.sum("inside").alias("size"), F.max(F.struct("inside", "component")).alias("main")).select(
        "node", F.col("main.component").alias("main"), F.ceil(F.col("main.inside") / CELL_ROWS).alias("inner"),
        F.ceil((F.col("size") - F.col("main.inside")) / CELL_ROWS).alias("outer")).where(F.col("outer") > 0)
    inside, weight = F.col("component") == F.col("main"), F.xxhash64("doc_id")
    own = F.when(inside, F.pmod(weight, "inner")).otherwise(F.col("inner") + F.pmod(weight, "outer"))
    first = F.when(inside, F.col("inner")).otherwise(0)
    met = rows.join(open_nodes, "node").select(
        "node", "doc_id", "component", own.alias("own"),
        F.explode(F.sequence(first, F.col("inner") + F.col("outer") - 1)).alias("other"))
    return met.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"),
                      "doc_id", "component")


def _candidates(alike: np.ndarray, least: float, close: float, leader: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a block whose signatures have ``least`` tokens in common.

    Of the members with ``close`` tokens in common with the leader, only the most similar
    ones are paired with any other document, and none with each other.
    """
    pairs = np.triu(alike >= least, 1)
    if leader is None:
        return np.nonzero(pairs)
    near = alike[leader] >= close
    near[leader] = True
    others = np.flatnonzero(~near)
    left, right = np.nonzero(pairs[np.ix_(others, others)])
    inside = np.flatnonzero(near)
    across = alike[np.ix_(others, inside)]
    best = np.argsort(-across, axis=1, kind="stable")[:, :PARTNERS]
    row, place = np.nonzero(np.take_along_axis(across, best, axis=1) >= least)
    return np.concatenate([others[left], others[row]]), np.concatenate([others[right], inside[best[row, place]]])


def _clusters(nodes: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """``cluster`` and ``doc_id``: members of a node whose signatures may belong to links.

    Two documents that have the same ``component`` already need no link.
    """
    n = TOKENS
    # Four standard deviations below what a pair at the threshold is expected to share.
    least = n * similarity - 4 * np.sqrt(n * similarity * (1 - similarity))
    # Two documents this close to a third are at least as similar as the threshold.
    close = n * (1 + similarity) / 2

    def run(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        ids = table.column("doc_id").to_numpy()
        leaders = table.column("leader").fill_null(-1).to_numpy()
        joined = table.column("component").to_numpy()
        tokens = table.column("tokens").combine_chunks().flatten().to_numpy().reshape(-1, n)
        clusters, docs = [], []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a < 2:
                continue
            own = tokens[a:b]
            alike = np.zeros((b - a, b - a), dtype=np.int16)
            for column in own.T:
                alike += column[:, None] == column
            alike[joined[a:b, None] == joined[a:b]] = 0
            ranks = leaders[a:b]
            leader = int(np.where(ranks < 0, ranks.max(), ranks).argmin()) if ranks.max() >= 0 else None
            left, right = _candidates(alike, least, close, leader)
            if leader is not None:
                group = ids[a:b][(alike[leader] >= close) | (np.arange(b - a) == leader)]
                if len(group) > 1:
                    # The same for all blocks and trees in which this document leads.
                    clusters.append(np.full(len(group), mix(ids[a:b][[leader]].view(np.uint64))[0]))
                    docs.append(group)
            roots = local_roots(b - a, left, right)
            for root in np.unique(roots[left]).tolist():
                group = ids[a:b][roots == root]
                clusters.append(np.full(len(group), mix(mix(group.view(np.uint64)).sum(keepdims=True))[0]))
                docs.append(group)
        return pa.record_batch([pa.array(np.concatenate(x).view(np.int64) if x else [], pa.int64())
                                for x in (clusters, docs)], names=["cluster", "doc_id"])

    rows = nodes.join(members.select("doc_id", "tokens"), "doc_id")
    # Trees that agree give the same cluster, which is then compared once.
    return map_groups(rows, "node", run, "cluster long, doc_id long").distinct().checkpoint()


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the whole set as bytes, of the ``wanted`` documents."""
    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1), size)],
                                                          pa.binary())], names=["doc_id", "shingles"])

    return map_texts(docs.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi"), sets,
                     "doc_id long, shingles binary")


def _links(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every two similar documents of a cluster."""
    def run(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        ids, found = table.column("doc_id").to_numpy(), []
        shingles = table.column("shingles")
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = [np.frombuffer(s.as_buffer(), np.uint64) for s in shingles.slice(a, b - a)]
            sizes = np.array([len(s) for s in own])
            values, column = np.unique(np.concatenate(own), return_inverse=True)
            row = np.repeat(np.arange(b - a), sizes)
            both = np.zeros((b - a, b - a))
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            for first in range(0, len(values), 4096):
                x, y = np.searchsorted(column, [first, first + 4096])
                held = np.zeros((b - a, 4096), dtype=np.float32)
                held[row[x:y], column[x:y] - first] = 1
                both += held @ held.T
            union = sizes[:, None] + sizes - both
            left, right = np.nonzero(np.triu(100 * both >= percent * union, 1))
            roots = local_roots(b - a, left, right)
            linked = np.flatnonzero(roots != np.arange(b - a))
            found.append(np.stack([ids[a:b][linked], ids[a:b][roots[linked]]]))
        pairs = np.concatenate(found, axis=1)
        return pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return map_groups(clusters.join(sets, "doc_id"), "cluster", run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar word shingles.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Words are runs without ASCII white space, A-Z lower-cased.  Two
    documents are linked if their sets of ``shingle_words``-word shingles share
    at least ``percent`` of their union.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reachable by links, itself included) and ``kept`` (it is that document).

    Texts without words, and null texts, are linked with nothing.  Rows that
    share a ``doc_id`` are in one group.  A row without ``doc_id`` has no
    component and is kept.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = _sketches(texts, shingle_words).checkpoint()
    full = sketches.where(F.col("doc_id").isNotNull() & F.col("tokens").isNotNull())
    # Documents with equal sets are one class, named by its smallest id.
    classes = full.groupBy("content", "n_shingles").agg(F.min("doc_id").alias("first"))
    named = full.select("doc_id", "content", "n_shingles").join(classes, ["content", "n_shingles"])
    copies = named.where(F.col("doc_id") != F.col("first")).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    members = _by_id(full.select("doc_id", "tokens")).join(
        classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]).persist()
    nodes, rest = _nodes(members)
    clusters = _clusters(nodes.withColumn("component", F.col("doc_id")), members, percent / 100)
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    dealt = _deal(clusters.join(sizes, "cluster"), "cluster").select(F.col("node").alias("cluster"), "doc_id")
    again = not rest.isEmpty()
    sets = _full_sets(texts, clusters.unionByName(rest, allowMissingColumns=True), shingle_words)
    if again:
        sets = _by_id(sets).persist()
    found = components(_links(dealt, sets, percent).unionByName(copies))
    if again:
        cells = _cells(rest, found).withColumn("leader", F.lit(None).cast("long"))
        links = _links(_clusters(cells, members, percent / 100), sets, percent)
        found = components(links.unionByName(found.toDF("a", "b")))
        sets.unpersist()
    members.unpersist()
    found = found.withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % the same."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=3, percent=85)
