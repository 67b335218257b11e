"""Kafka topics as sources and sinks.

Spark's Kafka source gives ``key, value, topic, partition, offset,
timestamp``; these helpers map it to the raw topic layout the jobs read
(``rec_id, topic_part, ts, rec_key, rec_value``) and write keyed records
back.  An offset orders records only within a partition; a single long built from
(partition, offset) is unique across partitions, while a total arrival order
across partitions also needs the record timestamp.  The Kafka data source package must be on the
classpath (``spark.jars.packages``); without it Spark reports the missing
source when the reader or writer is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_kafka(spark: SparkSession, bootstrap: str, topic: str, streaming: bool = True,
               starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """A topic read from the earliest offset, as a stream or (bounded) as a batch."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if not streaming:
        reader = reader.option("endingOffsets", "latest")
    if max_offsets_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


# Bits of the offset inside a rec_id built from a record's position; the
# partition number takes the bits above it, below the sign bit.
OFFSET_BITS = 51


def as_topic_records(kafka: DataFrame, order: str = "offset") -> DataFrame:
    """Kafka records in the raw topic layout.

    ``order="offset"`` uses the offset as ``rec_id`` (a single-partition
    topic, or order within a partition); ``order="position"`` packs the
    partition and offset into one long, ordered by partition first.
    """
    if order == "offset":
        rec_id = F.col("offset")
    elif order == "position":
        rec_id = (F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS)
                  + F.col("offset"))
    else:
        raise ValueError("order is 'offset' or 'position'")
    return kafka.select(rec_id.cast("long").alias("rec_id"),
                        F.col("partition").cast("int").alias("topic_part"),
                        F.col("timestamp").alias("ts"),
                        F.col("key").alias("rec_key"), F.col("value").alias("rec_value"))


def to_kafka_records(records: DataFrame, partition_col: str | None = None) -> DataFrame:
    """Keyed records (``rec_key``, ``rec_value``) in the Kafka sink's layout,
    with an explicit target partition when ``partition_col`` is given."""
    cols = [F.col("rec_key").cast("binary").alias("key"),
            F.col("rec_value").cast("binary").alias("value")]
    if partition_col:
        cols.append(F.col(partition_col).cast("int").alias("partition"))
    return records.select(*cols)


def write_kafka(records: DataFrame, bootstrap: str, topic: str,
                partition_col: str | None = None) -> None:
    """Appends keyed records to a topic; a failed send fails the job."""
    (to_kafka_records(records, partition_col).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save())
