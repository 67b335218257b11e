"""Text quality from a byte-level convolutional network, in numpy.

Each byte is one symbol out of 512: its value, plus 256 inside a word that
repeats the word before it.  Filters of five symbols slide over the whole
text; their responses are max-pooled within overlapping chunks, and the mean
and the maximum over all chunks give one probability.  A filter's response is
a sum of five table look-ups, so a text costs the same per byte whatever its
length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text_batches import Adam, fold, labelled_sample, map_texts, sigmoid
from .word_hashes import Words

WIDTH, FILTERS, CHUNK = 5, 16, 400


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, each text followed by ``WIDTH`` zeros, and where each begins."""
    words = Words(texts)
    repeated = np.zeros(len(words.starts) + 1, dtype=np.int8)
    repeated[1:-1] = words.hashes[1:] == words.hashes[:-1]
    heads = words.first[:-1]
    repeated[heads] = 0
    change = np.zeros(len(words.data) + 1, dtype=np.int8)
    change[words.starts] = repeated[:-1]
    change[words.ends] -= repeated[:-1]
    inside = np.cumsum(change[:-1], dtype=np.int8)
    sizes = np.diff(words.offsets)
    begins = words.offsets[:-1] + WIDTH * np.arange(len(sizes))
    out = np.zeros(len(words.data) + WIDTH * len(sizes), dtype=np.int16)
    at = np.arange(len(words.data)) + WIDTH * np.repeat(np.arange(len(sizes)), sizes)
    out[at] = words.data + np.int16(256) * inside
    return out, begins


class ConvNet:
    """Filters as one look-up table per tap, and a logistic layer over pooled responses."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = {
            "taps": rng.normal(0, 0.1, (WIDTH, 512, FILTERS)).astype(np.float32),
            "mean": rng.normal(0, 0.3, FILTERS).astype(np.float32),
            "top": rng.normal(0, 0.3, FILTERS).astype(np.float32),
            "bias": np.zeros(1, dtype=np.float32),
        }

    def _pool(self, codes: np.ndarray, begins: np.ndarray):
        """Response of every filter at every place, and the chunk starts of each text."""
        n = len(codes) - WIDTH + 1
        out = self.weights["taps"][0].take(codes[:n], axis=0)
        for tap in range(1, WIDTH):
            out += self.weights["taps"][tap].take(codes[tap:tap + n], axis=0)
        ends = np.append(begins[1:], len(codes)) - WIDTH + 1
        chunks = -(-(ends - begins) // CHUNK)
        first = np.cumsum(chunks) - chunks
        starts = np.repeat(begins, chunks) + CHUNK * (np.arange(chunks.sum()) - np.repeat(first, chunks))
        return out, starts, first, chunks, ends

    def _logits(self, pooled: np.ndarray, first: np.ndarray, chunks: np.ndarray):
        active = np.maximum(pooled, 0)
        mean = np.add.reduceat(active, first, axis=0) / chunks[:, None]
        top = np.maximum.reduceat(active, first, axis=0)
        w = self.weights
        return mean @ w["mean"] + top @ w["top"] + w["bias"][0], active, mean, top

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; a null text counts as empty."""
        codes, begins = symbols(texts)
        out, starts, first, chunks, ends = self._pool(codes, begins)
        # Windows over the zeros between two texts belong to neither.
        for gap in range(WIDTH - 1):
            past = ends[:-1] + gap
            out[past] = -np.inf
        pooled = np.maximum.reduceat(out, starts, axis=0)
        return sigmoid(self._logits(pooled, first, chunks)[0].astype(np.float64))

    def fit(self, sample: pd.DataFrame, epochs: int = 12, batch: int = 32, seed: int = 7) -> None:
        """Adam on log loss; a chunk's gradient reaches the window that gave its maximum."""
        rng, adam = np.random.default_rng(seed), Adam(self.weights, 0.01)
        texts, labels = pa.array(sample["text"], pa.string()), sample["label"].to_numpy(np.float32)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for rows in np.array_split(order, max(1, len(order) // batch)):
                if not len(rows):
                    continue
                codes, begins = symbols(texts.take(pa.array(rows)))
                out, starts, first, chunks, ends = self._pool(codes, begins)
                stops = np.minimum(starts + CHUNK, np.repeat(ends, chunks))
                places = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(starts, stops)])
                pooled = np.take_along_axis(out, places, axis=0)
                logits, active, mean, top = self._logits(pooled, first, chunks)
                error = (sigmoid(logits) - labels[rows]) / len(rows)
                owner = np.repeat(np.arange(len(rows)), chunks)
                back = error[owner, None] * (self.weights["mean"] / chunks[owner, None]
                                             + self.weights["top"] * (active == top[owner]))
                back = np.where(pooled > 0, back, 0).astype(np.float32)
                taps = np.zeros_like(self.weights["taps"])
                column = np.arange(FILTERS)
                for tap in range(WIDTH):
                    np.add.at(taps[tap], (codes[places + tap], column), back)
                adam.update({"taps": taps + 1e-5 * self.weights["taps"], "mean": error @ mean,
                             "top": error @ top, "bias": np.array([error.sum()])})


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000,
                  max_bytes: int = 20_000) -> ConvNet:
    """A network fitted to a bounded sample of labelled documents.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good text) of training rows
    only.  Up to ``per_class`` documents of each class of at most ``max_bytes``
    are used.  Without any, every text scores one half.
    """
    sample = labelled_sample(docs, labels, "quality", per_class, max_bytes)
    net = ConvNet()
    if len(sample):
        net.fit(sample, epochs=12 if len(sample) > 1000 else 40)
    else:
        net.weights = {k: np.zeros_like(v) for k, v in net.weights.items()}
    return net


def score_quality(docs: DataFrame, net: ConvNet, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1: good text) of every row.

    The whole text is scored, whatever its length.  Null and empty texts score
    alike; repeated rows are scored each; ``doc_id`` may be null.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column(0), pa.array(net.score(batch.column(1)), pa.float64())],
                               names=["doc_id", "score"])

    ids = docs.select("doc_id", "text")
    scored = map_texts(ids, run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, score double",
                       slice_bytes=1 << 18)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, net: ConvNet, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``threshold``."""
    at = docs.columns.index("text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(net.score(batch.column(at)) >= threshold))

    return map_texts(docs, run, docs.schema, slice_bytes=1 << 18)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    held_out = fold(F.col("doc_id"), 5) == 0
    net = train_quality(docs, labels.where(~held_out))
    return score_quality(docs, net).select("doc_id", held_out.alias("held_out"), "score", "predicted")
