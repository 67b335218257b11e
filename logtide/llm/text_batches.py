"""Running a numpy function over the texts of a table, slice by slice."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtide.session import ship_package

from .word_hashes import text_slices


def map_texts(rows: DataFrame, function: Callable[..., pa.RecordBatch], schema: str | StructType,
              text: str = "text", slice_bytes: int = 1 << 20) -> DataFrame:
    """Applies ``function`` to record batches that hold about ``slice_bytes`` of text.

    Rows stay in their partitions, and only one slice is worked on at a time,
    so memory depends on ``slice_bytes`` and the longest single text.
    """
    ship_package(rows.sparkSession)
    at = rows.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(at), slice_bytes):
                yield function(batch.slice(start, end - start))

    return rows.mapInArrow(run, schema)


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    max_bytes: int) -> pd.DataFrame:
    """Texts and labels for fitting a classifier, on the driver.

    Takes up to ``per_class`` labelled documents of each class, in the order of a hash of
    their ids.  Texts longer than ``max_bytes`` come last, for a corpus that has too few
    others, and only until a class holds ``per_class * max_bytes``; both bound what the driver
    holds.  ``labels`` should hold training rows only.
    """
    sizes = docs.where(F.col("text").isNotNull()).select("doc_id", F.octet_length("text").alias("bytes"))
    known = (labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
             .join(sizes, "doc_id"))
    order = [F.col("bytes") > max_bytes, F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = None
    for value in (0, 1):
        rows = known.where(F.col("label") == value).orderBy(*order).limit(per_class)
        before = F.sum("bytes").over(Window.orderBy(*order)) - F.col("bytes")
        rows = rows.withColumn("before", before).where(F.col("before") < per_class * max_bytes).select("doc_id", "label")
        chosen = rows if chosen is None else chosen.unionByName(rows)
    found = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(
        F.broadcast(chosen.distinct()), "doc_id").toPandas()
    return found.sort_values(["doc_id", "text"], ignore_index=True)[["text", "label"]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40.0, 40.0)))


class Adam:
    """Adam steps on a dictionary of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            m = self.mean[k] / (1 - 0.9 ** self.step)
            s = self.square[k] / (1 - 0.999 ** self.step)
            self.weights[k] -= (self.rate * m / (np.sqrt(s) + 1e-8)).astype(self.weights[k].dtype)
