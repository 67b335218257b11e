"""Classifiers by held-out accuracy, rules by brute force, main text by sample pages."""

from __future__ import annotations

import itertools
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from logtide.llm import html_text, page_samples, quality_classifier, quality_rules, toxicity
from logtide.llm.text_batches import labelled_sample

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _accuracy(spark, scored, folder, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    held = scored.where("held_out").join(labels, "doc_id")
    return held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_held_out_accuracy(spark, sf_small):
    assert _accuracy(spark, quality_classifier.document_quality(spark, sf_small), sf_small, "quality") > 0.9
    assert _accuracy(spark, toxicity.document_toxicity(spark, sf_small), sf_small, "toxic") > 0.9


def _paired_texts(count, seed):
    """Made-up texts: toxic ones hold an insult and a group name, clean ones either of them."""
    rng = random.Random(seed)
    insults, groups, others = ([f"{a}{b}{kind}" for a in "abcdef" for b in "vwxyz"] for kind in ("rude", "folk", "word"))
    rows = []
    for i in range(count):
        pair = [rng.choice(insults), rng.choice(groups)]
        words = rng.choices(others, k=12) + (pair if i % 2 else [rng.choice(pair)])
        rows.append((" ".join(rng.sample(words, len(words))), i % 2))
    return pd.DataFrame(rows, columns=["text", "label"])


def test_toxic_only_by_a_pair_of_terms():
    machine, unseen = toxicity.FactorizationMachine(), _paired_texts(1000, 2)
    machine.fit(_paired_texts(6000, 1), 3)
    found = machine.score(pa.array(unseen["text"], pa.string())) >= 0.7
    assert (found == unseen["label"]).mean() > 0.95


def test_odd_texts_are_scored(spark, docs, no_docs, loose_docs):
    labels = spark.createDataFrame([(7, 0, 1), (14, 1, 0), (21, 0, 1), (28, 1, 0)], "doc_id long, quality int, toxic int")
    net, machine = quality_classifier.train_quality(docs, labels), toxicity.train_toxicity(docs, labels)
    for score, model in ((quality_classifier.score_quality, net), (toxicity.score_toxicity, machine)):
        assert score(docs, model).where("score between 0 and 1").count() == docs.count()
        assert score(no_docs, model).count() == 0 and score(loose_docs, model).count() == 5
    assert quality_classifier.keep_good(docs, net, 0.0).columns == docs.columns
    assert quality_classifier.train_quality(no_docs, labels).score is not None


def test_score_does_not_depend_on_neighbours(texts):
    net, all_texts = quality_classifier.ConvNet(), list(texts.values())
    together = net.score(pa.array(all_texts, pa.string()))
    alone = [net.score(pa.array([t], pa.string()))[0] for t in all_texts]
    assert np.allclose(together, alone, atol=1e-6)


def _plain_quality(net, text):
    """The network's definition, one window and one chunk at a time."""
    data, codes, before = text.encode(), [], None
    for part in re.findall(rb"[^\x20\x09-\x0D]+|[\x20\x09-\x0D]", data):
        blank = part.isspace()
        codes += [b + 256 * (not blank and part == before) for b in part]
        before = before if blank else part
    codes += [0] * quality_classifier.WIDTH
    w = net.weights
    windows = [sum(w["taps"][tap][codes[at + tap]].astype(float) for tap in range(quality_classifier.WIDTH))
               for at in range(len(data) + 1)]
    chunks = [np.maximum(np.max(windows[at:at + quality_classifier.CHUNK], axis=0), 0)
              for at in range(0, len(windows), quality_classifier.CHUNK)]
    logit = np.mean(chunks, axis=0) @ w["mean"] + np.max(chunks, axis=0) @ w["top"] + w["bias"][0]
    return 1 / (1 + np.exp(-logit))


def test_quality_equals_a_plain_convolution(texts):
    some = [*list(texts.values())[:25], "", "a", "so so so\tso", "é" * 200, "x" * 399, "x" * 400, "ab cd " * 300]
    net = quality_classifier.ConvNet()
    assert np.allclose(net.score(pa.array(some, pa.string())), [_plain_quality(net, t) for t in some], atol=1e-5)


def test_toxicity_equals_a_plain_sum_over_pairs():
    machine, unseen = toxicity.FactorizationMachine(), _paired_texts(30, 4)["text"].tolist() + ["", "unknownterm"]
    machine.fit(_paired_texts(400, 3), 3, steps=1)
    rng = np.random.default_rng(6)
    machine.weights = {name: rng.normal(0, 0.3, w.shape) for name, w in machine.weights.items()}
    index = {term: at for at, term in enumerate(machine.terms.tolist())}
    linear, pairs = machine.weights["linear"], machine.weights["pairs"]
    want = []
    for text in unseen:
        terms = [index[t] for t in toxicity.text_terms(pa.array([text]))[1].tolist() if t in index]
        logit = machine.weights["bias"][0] + sum(linear[t] for t in terms)
        logit += sum(pairs[a] @ pairs[b] for a, b in itertools.combinations(terms, 2))
        want.append(1 / (1 + np.exp(-logit)))
    assert np.allclose(machine.score(pa.array(unseen)), want) and np.ptp(want) > 0.1


def test_rule_measurements(docs, texts, no_docs):
    want = {}
    for i, text in texts.items():
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        covered = {x for at, w in enumerate(windows) if count[w] > 1 for x in range(at, at + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                   len(lines) - len(set(lines)), len(covered))
    ledger = quality_rules.rule_ledger(docs)
    rows = ledger.collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == want
    few = {r.rule: r for r in quality_rules.ablation(ledger, "base").collect()}["few_words"]
    assert few.n_failed == sum(w[0] < 50 for w in want.values())
    assert few.n_only_this == sum(w[0] < 50 and 100 * w[4] <= 50 * w[0] for w in want.values())
    assert quality_rules.rule_ledger(no_docs).count() == 0


def test_main_text_of_unseen_pages():
    pages = page_samples.sample_pages(150, seed=11)
    right = total = 0
    for page, got in zip(pages, html_text.trained().extract(pages)):
        main = [" ".join("".join(p).split()) for _, p in html_text.Page(page).blocks
                if any(page_samples.MARK in x for x in p)]
        found = got.split("\n")
        right += len(set(main) & set(found))
        total += len(set(main) | set(found))
    assert right > 0.95 * total


def test_odd_pages(spark):
    # Made-up markup with the faults that real pages have.
    page = ('<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>One\n <b>two</b>&nbsp;three<p>Four five six seven'
            ' eight nine ten eleven<!-- x --><script>var a="</p>";</script></article><footer>&copy; us')
    rows = [(1, None, page), (2, "u", None), (3, "u", ""), (4, "u", "<" * 50 + "<p"), (5, "u", "<div>" * 3000)]
    got = {r.page_id: r for r in html_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "A & B\nOne two three\nFour five six seven eight nine ten eleven"
    assert got[1].n_chars == len(got[1].text) and got[2].text == got[3].text == got[5].text == ""


def test_many_unmatched_end_tags():
    page = "<p>Some text that stays.</p>" + "<div>" * 60_000 + "</section>" * 60_000
    begun = time.monotonic()
    assert len(html_text.Page(page).tags) == 60_003
    assert time.monotonic() - begun < 5


def test_long_text_without_repetition(spark):
    text = F.array_join(F.sequence(F.lit(1), F.lit(1_500_000)), " ")
    row = quality_rules.measure(spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))).first()
    assert (row.n_words, row.n_repeat_words) == (1_500_000, 0)


def test_learning_from_long_texts_alone(spark):
    """Long texts serve where a class has no others, up to a bound on their bytes."""
    docs = spark.createDataFrame([(i, f"w{i % 2} " * (400 if i < 40 else 10)) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    taken = labelled_sample(docs, labels, "quality", per_class=20, max_bytes=100)
    assert taken.groupby("label").size().to_dict() == {0: 12, 1: 12}
    only_long = labelled_sample(docs.where("doc_id < 40"), labels, "quality", per_class=20, max_bytes=100)
    assert only_long.groupby("label").size().to_dict() == {0: 2, 1: 2}
