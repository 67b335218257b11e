"""Running a streaming query over what is available, and per-batch sinks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtide.session import DEFAULT_CONF, new_work_dir
from logtide.sources.schemas import schema_of
from logtide.sources.topics import Source, stream_table

# Far-future event time of the end-of-input marker (see StreamDirs.close_input).
END_OF_INPUT_TS = dt.datetime(9999, 12, 31, 0, 0, 0)
END_OF_INPUT_REC_ID = 2 ** 63 - 1


@dataclass(frozen=True)
class StreamDirs:
    """Folders of one streaming job: checkpoint, sink and a control folder.

    The control folder carries an end-of-input marker: a keyless record far
    in the future.  It moves the event-time watermark past every open window
    so settled joins emit their last unmatched rows; the jobs drop it before
    any output because it has no key.
    """
    root: str
    #: Whether later runs go on from here, so that the input must stay open.
    resumed: bool = False

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def sink(self) -> str:
        return f"{self.root}/sink"

    @property
    def control(self) -> str:
        return f"{self.root}/control"

    @property
    def landed(self) -> str:
        return f"{self.root}/landed"

    def land(self, rows: DataFrame, number: int) -> None:
        """Keeps the output of step ``number``; doing so again replaces it."""
        rows.write.mode("overwrite").parquet(f"{self.landed}/b{number:012d}")

    def close_input(self, spark: SparkSession, table: str, **values) -> None:
        """Lands the end-of-input marker for ``table`` in the control folder.

        This ends the stream: once the marker has been read, every later
        record is older than the watermark and would be dropped as late.
        ``values`` fills columns the job filters on before its watermark
        (such as the topic of a multi-topic dump)."""
        schema = schema_of(table)
        row = {f.name: None for f in schema.fields}
        row.update(rec_id=END_OF_INPUT_REC_ID, ts=END_OF_INPUT_TS, **values)
        df = spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)
        df.coalesce(1).write.mode("append").parquet(f"{self.control}/{table}")


#: Session setting that names the folder where stream jobs keep their progress.
WORK_FOLDER = "spark.logtide.workFolder"


def new_stream_dirs(spark: SparkSession, purpose: str) -> StreamDirs:
    """Fresh folders for one run, or those of earlier runs under the session's work folder."""
    kept = spark.conf.get(WORK_FOLDER, None)
    if kept:
        return StreamDirs(f"{kept.rstrip('/')}/{purpose}", resumed=True)
    return StreamDirs(new_work_dir(spark, purpose))


def topic_with_control(spark: SparkSession, source: Source, table: str, dirs: StreamDirs,
                       glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic stream unioned with its control stream (end-of-input markers)."""
    data = stream_table(spark, source, table, glob, max_files_per_trigger)
    # An empty file makes sure the control folder exists before the stream starts.
    (spark.createDataFrame([], schema_of(table)).write.mode("append")
     .parquet(f"{dirs.control}/{table}"))
    control = stream_table(spark, f"{dirs.control}/{table}", table, "*.parquet")
    return data.unionByName(control)


@contextmanager
def keyed_state_store(spark: SparkSession) -> Iterator[None]:
    """Queries that start in here keep their state in RocksDB, which stateful processors
    need; other queries of the session keep the store that it names."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, DEFAULT_CONF[name])
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def times_with_ranges(spark: SparkSession) -> Iterator[None]:
    """Parquet files written in here tell the range of their timestamps, so that a reader of
    some hours skips the rest; Spark's usual type for them (INT96) has no ranges."""
    name = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(name)
    spark.conf.set(name, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Processes everything available now, in as many batches as the source
    limits allow, then stops; progress lives in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_landed(spark: SparkSession, dirs: StreamDirs, schema: str) -> None:
    """Appends the output of all steps landed since the last call to the sink, each row once."""
    rows = spark.readStream.schema(schema).parquet(f"{dirs.landed}/*")
    run_available(rows.writeStream.format("parquet").option("path", dirs.sink), dirs.checkpoint)


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink}/batch_id={batch_id}"


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Overwrites this batch's folder, so a replayed batch leaves the sink unchanged."""
    df.write.mode("overwrite").parquet(batch_folder(sink, batch_id))


def read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All per-batch folders of ``sink`` with their ``batch_id`` column."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(sink)


def last_per_key(df: DataFrame, keys: list[str], order_cols: list[str],
                 value_cols: list[str]) -> DataFrame:
    latest = F.max(F.struct(*order_cols, *value_cols)).alias("_l")
    return df.groupBy(*keys).agg(latest).select(*keys, *[f"_l.{c}" for c in value_cols])
