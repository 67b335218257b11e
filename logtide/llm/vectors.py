"""Reading arrays of numbers as numpy matrices, one vector length at a time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has entries, none of them null, NaN or infinite."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where((F.size(column) > 0) & ~bad)


def vector_lengths(rows: DataFrame, column: str = "embedding") -> list[int]:
    """The vector lengths in a table: one for each model that made them."""
    return sorted(r[0] for r in rows.select(F.size(column)).distinct().collect())


def for_each_length(rows: DataFrame, function: Callable[[DataFrame, int], DataFrame],
                    column: str = "embedding") -> DataFrame | None:
    """``function(rows of one length, length)`` for every length, united; None without rows."""
    found = None
    for length in vector_lengths(rows, column):
        part = function(rows.where(F.size(column) == length), length)
        found = part if found is None else found.unionByName(part)
    return found


def matrix(column: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(dtype).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest entry first keeps squares in range."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
