"""Turns a table of raw documents into packed training sequences.

    run(spark, "/data/tables")

reads ``documents`` and ``labels`` there and applies :data:`STAGES` in order.
Every stage takes ``(spark, docs, base_dir)`` and works on all documents that
the stage before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.line_dedup import drop_shared_lines
from logtide.llm.minhash_dedup import near_duplicates
from logtide.llm.packing import pack_documents
from logtide.llm.quality_classifier import keep_good, train_quality
from logtide.llm.substring_dedup import drop_repeated_passages
from logtide.session import work_root


#: Holds the columns that a stage passes on, so that their names clash with none of its own.
_OTHERS = "other_columns"


def _packed(docs: DataFrame) -> DataFrame:
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("packed"), *others).alias(_OTHERS))


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """Changed texts with the columns of ``docs``, ``n_chars`` counted anew."""
    known = {"doc_id": F.col("doc_id"), "text": F.col("text"),
             "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return changed.select([known[c].alias(c) if c in known else F.col(f"{_OTHERS}.`{c}`") for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that a classifier fitted to ``labels`` takes for junk."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return keep_good(docs, train_quality(docs, labels))


def drop_common_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops lines that at least five documents hold, but for one copy."""
    return _with_text(docs, drop_shared_lines(_packed(docs), carry=(_OTHERS,)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_common_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops passages of 50 words and more that an earlier document holds."""
    return _with_text(docs, drop_repeated_passages(_packed(docs), carry=(_OTHERS,)))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs what is left into sequences of at most 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("lines", drop_common_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("passages", drop_common_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written before the next stage reads it."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, base_dir)
