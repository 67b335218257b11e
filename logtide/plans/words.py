"""Word records: running counts, totals, case fan-out and raw conversion.

``word_feed`` records carry one word each; the whole value is the word, an
exact string (case, spaces and Unicode form matter; '' is a word).  Arrival
order is ``rec_id``.  Redelivered copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.functions.records import long_to_be_bytes, text_to_utf8
from logtide.functions.text import lower_case, upper_case
from logtide.operators.records import distinct_records, keyed_records
from logtide.operators.scans import DEFAULT_ROWS_PER_BUCKET, keyed_running_sum, range_bucket
from logtide.sources.sinks import write_table
from logtide.sources.topics import read_table
from logtide.session import new_work_dir, work_root


def running_count_of(feed: DataFrame, keys: list[str],
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each record with the number of records of its key (``keys``) so far.

    Skew-safe: a word holding a large share of the feed is counted in many
    rec_id ranges in parallel and stitched with per-range offsets.
    """
    recs = (feed.where(F.col("word").isNotNull())
            .select("rec_id", *[k for k in keys if k != "word"], "word")
            .withColumn("_one", F.lit(1)))
    bucket = range_bucket(recs, "rec_id", rows_per_bucket)
    counted = keyed_running_sum(recs, keys, ["rec_id"], "_one", bucket, "running_count",
                                distinct_rows=True)
    return counted.drop("_one")


def running_word_count_of(feed: DataFrame,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    return running_count_of(feed, ["word"], rows_per_bucket).select(
        "rec_id", "word", "running_count")


def running_word_count_per_partition_of(feed: DataFrame,
                                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                                        ) -> DataFrame:
    """Counts kept separately per input partition, as unshuffled local state counts."""
    return running_count_of(feed, ["src_part", "word"], rows_per_bucket).select(
        "rec_id", "src_part", "word", "running_count")


def word_totals_of(feed: DataFrame) -> DataFrame:
    """Final count per word (partial aggregation absorbs hot words)."""
    return (keyed_records(feed, ["word"], columns=["word"]).groupBy("word")
            .agg(F.count(F.lit(1)).alias("total")))


def fanout_branches_of(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(upper, lower) branches: every record, NULL words included."""
    return _branches(distinct_records(feed, columns=["word"]))


def _branches(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    upper = recs.select(F.lit("upper").alias("branch"), "rec_id",
                        upper_case("word").alias("value"))
    lower = recs.select(F.lit("lower").alias("branch"), "rec_id",
                        lower_case("word").alias("value"))
    return upper, lower


def fanout_to_sinks(feed: DataFrame, upper_path: str, lower_path: str) -> None:
    """Writes both branches from one read of the input.

    The de-duplicated input is checkpointed once (to the cluster's checkpoint
    folder), so both writes read it instead of recomputing it; each branch
    overwrites its own folder, so a retried run leaves both unchanged.
    """
    work_root(feed.sparkSession)
    recs = distinct_records(feed, columns=["word"]).checkpoint(eager=True)
    upper, lower = _branches(recs)
    write_table(upper, upper_path)
    write_table(lower, lower_path)


def word_records_to_raw_of(feed: DataFrame) -> DataFrame:
    """Raw message-log form: 8-byte big-endian key and UTF-8 value bytes."""
    return distinct_records(feed, columns=["word"]).select(
        long_to_be_bytes("rec_id").alias("rec_key"),
                                         text_to_utf8("word").alias("rec_value"))


# ------------------------------------------------------- jobs on a folder

def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "word_feed")


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word record with its word's count so far."""
    return running_word_count_of(_feed(spark, base_dir))


def running_word_count_per_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word count per input partition."""
    return running_word_count_per_partition_of(_feed(spark, base_dir))


def word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final count of every word."""
    return word_totals_of(_feed(spark, base_dir))


def fanout_case_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper- and lower-cased copies of every record, written to two sinks and read back."""
    out = new_work_dir(spark, "fanout")
    fanout_to_sinks(_feed(spark, base_dir), f"{out}/upper", f"{out}/lower")
    return spark.read.parquet(f"{out}/upper").unionByName(spark.read.parquet(f"{out}/lower"))


def word_records_to_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word records as raw binary key and value."""
    return word_records_to_raw_of(_feed(spark, base_dir))


# ------------------------------------ SQL of the same results (DuckDB dialect)

_WORDS_SQL = """
WITH recs AS (SELECT DISTINCT rec_id, src_part, word FROM word_feed WHERE word IS NOT NULL)
"""

RUNNING_WORD_COUNT_SQL = _WORDS_SQL + """
SELECT rec_id, word, row_number() OVER (PARTITION BY word ORDER BY rec_id) AS running_count
FROM recs
"""

RUNNING_WORD_COUNT_PER_PARTITION_SQL = _WORDS_SQL + """
SELECT rec_id, src_part, word,
       row_number() OVER (PARTITION BY src_part, word ORDER BY rec_id) AS running_count
FROM recs
"""

WORD_TOTALS_SQL = _WORDS_SQL + """
SELECT word, count(*) AS total FROM recs GROUP BY word
"""
