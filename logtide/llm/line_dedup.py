"""Drops lines that many documents share, keeping one copy of each.

A line's key is the line without surrounding ASCII white space and with A-Z
lower-cased.  Keys are hashed to 64 bits, so only fixed-size rows are shuffled
to count documents; each text is shuffled once, to meet its list of lines.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A key that is equal for lines equal without ASCII white space at their
    ends and with A-Z lower-cased.

    Lines with other characters are lower-cased as Latin-1 bytes.  That also
    moves the lead bytes of some UTF-8 sequences, but each keeps its own number
    of continuation bytes, so different lines still have different keys.
    """
    at_edge = reduce(or_, [f(line, F.lit(c)) for c in SPACE for f in (F.startswith, F.endswith)])
    bare = F.when(at_edge, F.btrim(line, F.lit(SPACE))).otherwise(line)
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.lower(F.decode(bare.cast("binary"), "ISO-8859-1")))


def _shared_key_hash(line: Column, min_chars: int) -> Column:
    """Hash of the line's key; null when the key has under ``min_chars`` code points."""
    at_edge = reduce(or_, [f(line, F.lit(c)) for c in SPACE for f in (F.startswith, F.endswith)])
    short = F.when(at_edge, F.length(F.btrim(line, F.lit(SPACE))) < min_chars).otherwise(
        F.length(line) < min_chars)
    return F.when(~short, F.xxhash64(line_key(line)))


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Texts without the lines that at least ``min_docs`` documents hold.

    ``docs`` needs ``doc_id`` and ``text``; of its other columns, those named in
    ``carry`` are returned as they are and the rest ignored.  A key of at least ``min_chars`` code points found in ``min_docs`` documents loses
    all its lines except those of the largest ``doc_id`` holding it.  Returns
    one row per input row: ``doc_id``, ``text`` (the lines left, joined by line
    feeds), ``n_lines`` before dropping and ``n_dropped``.

    A null or empty text is one empty line.  Rows that share a ``doc_id`` count
    as one document.  A row without ``doc_id`` is returned whole and counts for
    no key.  An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *carry)
    hashes = F.transform(F.split("text", "\n", -1), lambda x: _shared_key_hash(x, min_chars))
    holders = (
        texts.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.explode(F.array_distinct(F.array_compact(hashes))).alias("key_hash"))
        .distinct()
    )
    shared = (
        holders.groupBy("key_hash")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("key_hash", "keeper")
    )
    unwanted = (
        holders.join(shared, "key_hash")
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id").agg(F.collect_list("key_hash").alias("unwanted"))
    )
    left = F.filter(
        F.split("text", "\n", -1),
        lambda x: ~F.coalesce(F.array_contains("unwanted", _shared_key_hash(x, min_chars)), F.lit(False)),
    )
    n_lines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return (
        texts.join(unwanted, "doc_id", "left")
        .select("doc_id", "text", F.when(F.col("unwanted").isNotNull(), left).alias("left"), *carry)
        .select(
            "doc_id",
            F.when(F.col("left").isNull(), F.col("text"))
            .otherwise(F.array_join("left", "\n")).alias("text"),
            n_lines.cast("long").alias("n_lines"),
            F.when(F.col("left").isNull(), F.lit(0))
            .otherwise(n_lines - F.size("left")).cast("long").alias("n_dropped"),
            *carry,
        )
    )


def document_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and the digest of what is left of every document."""
    kept = drop_shared_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
