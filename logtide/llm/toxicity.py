"""Toxic documents found by a factorization machine over hashed terms.

A document's terms are the distinct words and word beginnings it holds, as
64-bit hashes.  Besides one weight per term, the machine learns a short vector
per term whose products score pairs, so that two terms can mean more together
than apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text_batches import Adam, fold, labelled_sample, map_texts, sigmoid
from .word_hashes import NOT_LETTERS, Words, text_slices

PREFIX_BYTES, FACTORS = 5, 4


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and term hash of each row's distinct words and word beginnings, in order.

    The texts are taken slice by slice, since the words of a slice need many
    times the memory of its distinct terms.
    """
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64))]
    for start, end in text_slices(texts):
        words = Words(texts.slice(start, end - start), lower=True, gaps=NOT_LETTERS)
        rows = np.tile(np.repeat(np.arange(start, end), words.counts()), 2)
        hashes = np.concatenate([words.hashes, words.prefix_hashes(PREFIX_BYTES)])
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        found.append((rows[new], hashes[new]))
    return np.concatenate([r for r, _ in found]), np.concatenate([h for _, h in found])


class FactorizationMachine:
    """Weights and pair vectors of the terms kept in training, sorted by hash."""

    def __init__(self) -> None:
        self.terms = np.zeros(0, dtype=np.uint64)
        self.weights = {"bias": np.zeros(1), "linear": np.zeros(0), "pairs": np.zeros((0, FACTORS))}

    def _known(self, rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and index of the terms that were kept in training."""
        if not len(self.terms):
            return rows[:0], rows[:0]
        at = np.searchsorted(self.terms, hashes)
        at[at == len(self.terms)] = 0
        known = self.terms[at] == hashes
        return rows[known], at[known]

    def _sums(self, rows: np.ndarray, terms: np.ndarray, n: int):
        v = self.weights["pairs"][terms]
        total = np.stack([np.bincount(rows, v[:, f], n) for f in range(FACTORS)], axis=1)
        logits = (self.weights["bias"][0] + np.bincount(rows, self.weights["linear"][terms], n)
                  + 0.5 * ((total ** 2).sum(axis=1) - np.bincount(rows, (v ** 2).sum(axis=1), n)))
        return logits, total, v

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; a null text counts as empty."""
        return sigmoid(self._sums(*self._known(*text_terms(texts)), len(texts))[0])

    def fit(self, sample: pd.DataFrame, min_texts: int, steps: int = 300, batch: int = 1024, seed: int = 7) -> None:
        """Adam steps on log loss, over all terms that at least ``min_texts`` texts hold.

        How closely a term alone goes with a class does not matter, since it may
        count only together with another.  A pull of all weights towards zero holds back
        chance; it is weaker for terms that go with one class more than chance explains.
        """
        rng = np.random.default_rng(seed)
        sample = sample.iloc[rng.permutation(len(sample))]
        texts, y = pa.array(sample["text"], pa.string()), sample["label"].to_numpy(float)
        rows, hashes = text_terms(texts)
        terms, index = np.unique(hashes, return_inverse=True)
        holders = np.bincount(index)
        kept = holders >= min_texts
        self.terms = terms[kept]
        # Chi-square of term against class, about 1 by chance.
        expected = holders * y.mean()
        tie = ((np.bincount(index, y[rows]) - expected) ** 2 / (expected * (1 - y.mean()) + 0.5))[kept]
        n = len(self.terms)
        self.weights = {"bias": np.zeros(1), "linear": np.zeros(n), "pairs": rng.normal(0, 0.01, (n, FACTORS))}
        rows, terms = self._known(rows, hashes)
        adam, pull = Adam(self.weights, 0.05), min_texts / len(y) / np.maximum(tie / 10, 0.25)
        edges = np.append(np.arange(0, len(y), batch), len(y))
        cuts = np.searchsorted(rows, edges)
        for step in range(steps):
            adam.rate = 0.05 * (1 - step / steps)
            at = step % (len(edges) - 1)
            first, last = edges[at], edges[at + 1]
            row, term = rows[cuts[at]:cuts[at + 1]] - first, terms[cuts[at]:cuts[at + 1]]
            logits, total, v = self._sums(row, term, last - first)
            error = (sigmoid(logits) - y[first:last]) / (last - first)
            pair = error[row, None] * (total[row] - v)
            adam.update({
                "bias": np.array([error.sum()]),
                "linear": np.bincount(term, error[row], n) + pull * np.sign(self.weights["linear"]),
                "pairs": np.stack([np.bincount(term, pair[:, f], n) for f in range(FACTORS)], axis=1)
                + pull[:, None] * np.sign(self.weights["pairs"]) + 1e-4 * self.weights["pairs"]})


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000,
                   max_bytes: int = 20_000, min_texts: int = 3) -> FactorizationMachine:
    """A machine fitted to a bounded sample of labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (1: toxic) of training rows only.
    Up to ``per_class`` documents of each class of at most ``max_bytes`` are
    used, and all terms that ``min_texts`` of them hold.  Without any document,
    every text scores one half.
    """
    sample = labelled_sample(docs, labels, "toxic", per_class, max_bytes)
    machine = FactorizationMachine()
    if len(sample):
        machine.fit(sample, min_texts)
    return machine


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1: toxic) of every row.

    The whole text is scored, whatever its length.  Null and empty texts score
    alike; repeated rows are scored each; ``doc_id`` may be null.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column(0), pa.array(machine.score(batch.column(1)), pa.float64())],
                               names=["doc_id", "score"])

    ids = docs.select("doc_id", "text")
    scored = map_texts(ids, run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out of training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    held_out = fold(F.col("doc_id"), 3) == 1
    machine = train_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, machine).select("doc_id", held_out.alias("held_out"), "score", "predicted")
