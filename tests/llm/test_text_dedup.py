"""Line, passage and near-duplicate removal against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from logtide.llm.line_dedup import drop_shared_lines
from logtide.llm.minhash_dedup import near_duplicates
from logtide.llm.substring_dedup import drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_shared_lines(docs, texts):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        lines = text.split("\n")
        left = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i] = ("\n".join(left), len(lines), len(lines) - len(left))
    assert any(n for _, _, n in want.values())
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(docs).collect()} == want


def test_repeated_passages(docs, texts):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at:at + 50]), i)
    want = {}
    for i, own in words.items():
        gone = {x for at in range(len(own) - 49) if first[tuple(own[at:at + 50])] < i for x in range(at, at + 50)}
        kept = " ".join(w for x, w in enumerate(own) if x not in gone)
        want[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    rows = drop_repeated_passages(docs, carry=("score",)).collect()
    assert sum(n > 0 for _, n, _ in want.values()) > 10
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == want
    for r in rows:
        assert hashlib.sha256(" ".join(WORD.findall(r.text)).encode()).hexdigest() == r.kept_sha256
        assert r.n_removed or r.text == texts[r.doc_id]


def _groups(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(text.translate(LOWER))
        sets[i] = {tuple(w[a:a + size]) for a in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates(docs, texts):
    for size, percent in ((3, 85), (5, 80)):
        want = _groups(texts, size, percent)
        assert len({g for _, g in want.values()}) < len(want)
        rows = near_duplicates(docs, size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_group_of_near_copies(spark, monkeypatch):
    """Nodes above the block size are compared block by block."""
    from logtide.llm import minhash_dedup
    monkeypatch.setattr(minhash_dedup, "NODE_ROWS", 20)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[:i % 100], f"x{i}", *base[i % 100 + 1:]])) for i in range(400)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {r.component_id for r in got.collect()} == {0}


def test_edited_copies_beside_a_large_group(spark, monkeypatch):
    """A page is found to belong to a group whatever the size of the group."""
    from logtide.llm import minhash_dedup
    monkeypatch.setattr(minhash_dedup, "NODE_ROWS", 10)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[:100], f"x{i}", *base[101:]])) for i in range(600)]
    for i in range(600, 1200):
        words = list(base)
        for at in range(i % 29, 200, 34):
            words[at] = f"y{i}"
        rows.append((i, " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()
    assert sum(r.component_id != 0 for r in got) == 0


def test_links_beside_a_group_that_never_parts(spark, monkeypatch):
    """Documents that always meet a large group, but are similar to each other alone, are linked."""
    from logtide.llm import minhash_dedup
    for name, value in {"NODE_ROWS": 10, "CELL_ROWS": 15, "TREES": 4, "LEVELS": 1, "DEALT_LEVEL": 1}.items():
        monkeypatch.setattr(minhash_dedup, name, value)
    base = [f"w{i}" for i in range(200)]
    texts = {i: [*base[:i], f"x{i}", *base[i + 1:]] for i in range(200)}
    for i in range(200, 280, 2):
        words = list(base)
        for at in range(i % 27, 200, 27):
            words[at] = f"y{i}"
        texts[i], texts[i + 1] = words, [*words[:-1], f"z{i}"]
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 if i < 200 else i // 2 * 2 for i in texts}


def test_joins_do_not_move_the_signatures_again(spark, docs, monkeypatch):
    """Signatures are dealt by document once, however many comparisons look them up."""
    from logtide.llm import minhash_dedup
    plans, nodes_of = [], minhash_dedup._nodes

    def nodes(members):
        members.count()
        other = spark.range(1000).withColumnRenamed("id", "doc_id").hint("merge")
        plans.append(other.join(members, "doc_id")._jdf.queryExecution().executedPlan().toString())
        return nodes_of(members)

    monkeypatch.setattr(minhash_dedup, "_nodes", nodes)
    near_duplicates(docs)
    joined = plans[0].split("InMemoryRelation")[0]
    assert "SortMergeJoin" in joined and joined.count("Exchange hashpartitioning") == 1


def test_empty_tables_and_missing_ids(no_docs, loose_docs):
    for operator in (drop_shared_lines, drop_repeated_passages, near_duplicates):
        assert operator(no_docs).count() == 0
        assert operator(loose_docs).count() == 5
    assert [r.text for r in drop_repeated_passages(loose_docs, 2).where("doc_id = 2").collect()] == [""]
    assert {r.component_id for r in near_duplicates(loose_docs).where("doc_id > 0").collect()} == {1}
