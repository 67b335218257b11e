"""Removes long word passages that an earlier document already holds.

Every run of ``window`` words is compared across all documents by fingerprint.
To keep most runs out of the shuffle, each is first reduced to its anchor: the
smallest fingerprint among the eight-word runs inside it.  Equal runs have
equal anchors, so only runs whose anchor occurs in several documents are
compared.  The group's smallest document id comes from partial aggregation, so
a passage that very many documents share is no burden to one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import work_root

from .text_batches import map_texts
from .word_hashes import Words

ANCHOR_WORDS = 8
_LARGEST = np.uint64(2 ** 64 - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from minima of doubling width."""
    have, out = 1, values
    while 2 * have <= width:
        out, have = np.minimum(out[:-have], out[have:]), 2 * have
    rest = width - have
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word, fingerprint and anchor of every run of ``window`` words."""
    at, runs = words.run_hashes(window)
    size = min(ANCHOR_WORDS, window)
    grams = np.full(len(words.hashes), _LARGEST)
    where, hashes = words.run_hashes(size)
    grams[where] = hashes
    anchors = _sliding_minimum(grams, window - size + 1)[at] if len(at) else runs
    return np.searchsorted(words.first, at, side="right") - 1, at, runs, anchors


def _member(values: np.ndarray, rows: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Whether each value is in its row's list of signed 64-bit integers."""
    lists = pa.concat_arrays([lists])
    sizes = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    wanted = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(lists), dtype=np.uint64), sizes)
    # Mixing the row in makes one sorted list serve all rows.
    salt = np.uint64(0x9E3779B97F4A7C15)
    pool = np.unique(wanted + owner * salt)
    if not len(pool):
        return np.zeros(len(values), dtype=bool)
    keys = values + rows.astype(np.uint64) * salt
    at = np.searchsorted(pool, keys)
    at[at == len(pool)] = 0
    return pool[at] == keys


def _repeats(rows: DataFrame, key: str) -> DataFrame:
    """Keys found in several documents, with the smallest document id."""
    return (rows.groupBy(key).agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
            .where(F.col("earliest") < F.col("latest")).select(key, "earliest"))


def _cut(text: str, words: Words, row: int, drop: np.ndarray) -> tuple[str, str]:
    """The text without its dropped words, and its kept words joined by spaces."""
    first, last = words.first[row], words.first[row + 1]
    base, raw = words.offsets[row], text.encode()
    starts, ends, gone = words.starts[first:last] - base, words.ends[first:last] - base, drop[first:last]
    plain = b" ".join(raw[a:b] for a, b, g in zip(starts.tolist(), ends.tolist(), gone.tolist()) if not g)
    if not gone.any():
        return text, plain.decode()
    # A dropped word goes with the white space after it.
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
    left, at = [], 0
    for a, b in edges.reshape(-1, 2).tolist():
        left.append(raw[at:starts[a]])
        at = starts[b] if b < len(starts) else len(raw)
    return b"".join([*left, raw[at:]]).decode(), plain.decode()


def drop_repeated_passages(docs: DataFrame, window: int = 50, carry: tuple[str, ...] = ()) -> DataFrame:
    """Texts without the words of any ``window``-word run that an earlier document holds.

    ``docs`` needs ``doc_id`` and ``text``; of its other columns, those named in
    ``carry`` are returned as they are and the rest ignored.  A word goes if some run of ``window`` words covering it also occurs in a document
    with a smaller ``doc_id``; runs are judged on the texts as given.  Returns
    one row per input row: ``doc_id``, ``text`` (unchanged if nothing was
    removed, else without the removed words and the white space after them),
    ``n_words``, ``n_removed`` and ``kept_sha256``, the digest of the kept words
    joined by one space.

    A null text is empty.  Rows that share a ``doc_id`` count as one document,
    so they lose nothing to each other.  Rows without ``doc_id`` are kept whole.
    """
    work_root(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    given = docs.select("doc_id", "text", *carry)
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    carried = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)

    def anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, _, _, found = _windows(Words(batch.column(1)), window)
        change = np.flatnonzero(np.diff(found, prepend=~found[:1]) | np.diff(rows, prepend=-1).astype(np.uint64))
        pairs = np.unique(np.stack([rows[change].astype(np.uint64), found[change]], axis=1), axis=0)
        return pa.record_batch([pa.array(pairs[:, 1].view(np.int64) if len(pairs) else [], pa.int64()),
                                batch.column(0).take(pa.array(pairs[:, 0].astype(np.int64)))],
                               names=["anchor", "doc_id"])

    def compared(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, _, runs, found = _windows(Words(batch.column(1)), window)
        shared = _member(found, rows, batch.column(2))
        return pa.record_batch([pa.array(runs[shared].view(np.int64)),
                                batch.column(0).take(pa.array(rows[shared]))], names=["run", "doc_id"])

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch.column(1))
        rows, at, runs, _ = _windows(words, window)
        starts = at[_member(runs, rows, batch.column(2))]
        change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        drop = np.cumsum(change[:-1]) > 0
        left, digests = [], []
        for row, text in enumerate(batch.column(1).to_pylist()):
            kept, plain = _cut(text or "", words, row, drop)
            left.append(kept)
            digests.append(hashlib.sha256(plain.encode()).hexdigest())
        removed = np.concatenate([[0], np.cumsum(drop)])[words.first]
        return pa.record_batch([batch.column(0), pa.array(left, pa.string()), pa.array(words.counts(), pa.int64()),
                                pa.array(np.diff(removed), pa.int64()), pa.array(digests, pa.string()),
                                *batch.columns[3:]],
                               names=["doc_id", "text", "n_words", "n_removed", "kept_sha256", *carry])

    held = map_texts(texts, anchors, f"anchor long, doc_id {kind}").checkpoint()
    routes = (held.join(_repeats(held, "anchor"), "anchor")
              .groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    runs = map_texts(texts.join(routes, "doc_id"), compared, f"run long, doc_id {kind}")
    removed = (runs.join(_repeats(runs, "run"), "run").where(F.col("doc_id") > F.col("earliest"))
               .groupBy("doc_id").agg(F.collect_set("run").alias("runs")))
    # The same rows and columns as joined above, so that one shuffle of the texts serves both.
    known = given.where(F.col("doc_id").isNotNull()).join(removed, "doc_id", "left")
    unknown = given.where(F.col("doc_id").isNull()).withColumn("runs", F.lit(None).cast("array<long>"))
    columns = ["doc_id", "text", "runs", *carry]
    return map_texts(known.select(columns).unionByName(unknown.select(columns)), cut,
                     f"doc_id {kind}, text string, n_words long, n_removed long, kept_sha256 string{carried}")


def document_passage_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts and the digest of what is left of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
