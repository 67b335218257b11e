"""Record-level cleanup shared by every topic: redelivered copies and NULL keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def distinct_records(df: DataFrame, id_col: str = "rec_id",
                     columns: list[str] | None = None) -> DataFrame:
    """One row per record: rows sharing ``id_col`` are redelivered copies.

    Copies are identical in every column, so a plain ``distinct`` is exact;
    it runs as a hash aggregate with map-side partial de-duplication (a
    ``dropDuplicates`` on the id alone would carry the other columns in
    sort-based aggregation buffers).  The shuffle hashes whole records, which
    are near-unique, so it cannot skew.  ``id_col`` names the identity the
    caller relies on.  ``columns`` projects first (the id is always kept), so
    the scan reads only what the job uses.
    """
    if id_col not in df.columns:
        raise ValueError(f"no record id column {id_col!r}")
    if columns is not None:
        df = df.select(*([id_col] + [c for c in columns if c != id_col]))
    return df.distinct()


def keyed_records(df: DataFrame, key_cols: list[str], id_col: str = "rec_id",
                  required: list[str] | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """Distinct records whose key columns (and ``required`` columns) are not NULL."""
    cond = F.lit(True)
    for c in list(key_cols) + list(required or []):
        cond = cond & F.col(c).isNotNull()
    return distinct_records(df.where(cond), id_col, columns)
