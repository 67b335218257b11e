"""Roots and proofs against a tree built in plain Python."""

from __future__ import annotations

import pytest
from hashlib import sha256
from pyspark.sql import functions as F

from logtide.llm.merkle_manifest import height, log_position, nodes_at, proof_digest, prove_rows, root_of, row_digest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's joined siblings before and after it on every level."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        low = levels[-1]
        levels.append([digest("".join(low[i:i + 8])) for i in range(0, len(low), 8)])
    proofs = []
    for i in range(len(leaves)):
        steps = []
        for low in levels[:-1]:
            first = i // 8 * 8
            steps.append(("".join(low[first:i]), "".join(low[i + 1:first + 8])))
            i //= 8
        proofs.append(steps)
    return levels[-1][0], proofs


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 65, 700])
def test_log_positions_follow_completion(leaves):
    order = []

    def complete(level: int, index: int) -> None:
        if level:
            for child in range(index * 8, min(index * 8 + 8, nodes_at(level - 1, leaves))):
                complete(level - 1, child)
        order.append((level, index))

    complete(height(leaves), 0)
    assert [log_position(level, index, leaves) for level, index in order] == list(range(len(order)))


def test_proofs_of_groups_of_many_sizes(spark):
    # Groups of one row, of one builder's block and of several blocks; extra columns named like results.
    sizes = {None: 1, "": 9, "a": 4097, "z": 70, "é": 1}
    rows = [(n, name, "x", "y") for name, size in sizes.items() for n in range(size)]
    table = spark.createDataFrame(rows, "id long, name string, root string, leaves string").repartition(5)
    table = table.withColumn("digest", row_digest(F.col("id"), F.col("name")))
    got = prove_rows(table.drop("root"), "name", ["id"])
    again = got.withColumn("again", root_of(F.col("digest"), F.col("proof"))).withColumn("all", proof_digest(F.col("proof")))
    found = {(r["name"], r["id"]): r for r in again.collect()}
    assert len(found) == len(rows)
    plain = {}
    for name, size in sizes.items():
        texts = ["-" if name is None else f"{len(name.encode())}:{name}"] * size
        plain[name] = plain_tree([digest(f"{len(str(n))}:{n}{text}") for n, text in enumerate(texts)])
    root, tops = plain_tree([sub for sub, _ in plain.values()])
    for (name, (sub, proofs)), top in zip(plain.items(), tops):
        for n, proof in enumerate(proofs):
            row = found[name, n]
            steps = proof + top
            assert [(s.left, s.right) for s in row.proof] == steps
            assert (row.subroot, row.root, row.again) == (sub, root, root)
            assert row["all"] == digest("".join(left + right for left, right in steps))


def test_repeated_rows_missing_ids_and_no_rows(spark):
    table = spark.createDataFrame([(1, None), (1, None), (None, "t"), (2, "")], "doc_id long, text string")
    table = table.withColumn("digest", row_digest(F.col("doc_id"), F.col("text"))).withColumn("lang", F.lit("xx"))
    proved = prove_rows(table, "lang", ["doc_id"])
    checked = proved.select(root_of(F.col("digest"), F.col("proof")) == F.col("root")).collect()
    assert [r[0] for r in checked] == [True] * 4
    assert prove_rows(table.limit(0), "lang", ["doc_id"]).count() == 0


def test_changed_row_leads_elsewhere(spark, docs):
    table = docs.withColumn("digest", row_digest(F.col("doc_id"), F.col("text")))
    other = row_digest(F.col("doc_id"), F.concat("text", F.lit(".")))
    proved = prove_rows(table, "score", ["doc_id"]).where(F.col("text").isNotNull())
    assert proved.where(root_of(other, F.col("proof")) == F.col("root")).count() == 0
