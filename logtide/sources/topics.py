"""Batch and streaming readers for topic dumps.

A topic lives in a folder either as ``<name>.parquet`` beside other tables
or as a folder of part files.  Batch reads see the files present when the
plan is made; stream reads pick up files that land later.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from logtide.sources.schemas import schema_of

#: Where stream jobs read: a folder of tables, or streams by table name.
Source = str | Mapping[str, DataFrame]


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, source: Source, name: str,
                 glob: str | None = None, max_files_per_trigger: int | None = None,
                 ) -> DataFrame:
    """Stream the files of table ``name`` landing in the folder ``source``.

    ``source`` may instead map table names to streams made elsewhere, such as a
    Kafka topic in the table's columns; these keep their own limits per batch.

    Without ``glob`` the topic is ``<name>.parquet``, a file or a folder of part
    files; files added to the folder later are read too.  ``glob`` instead
    selects the topic's files inside a shared folder, and may name the table as
    ``{table}`` (``"{table}-*.parquet"``).  Pass ``glob="*.parquet"`` when ``source``
    is a folder holding only this topic's part files.
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    if not isinstance(source, str):
        return source[name].select(schema_of(name).fieldNames())
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        return reader.option("pathGlobFilter", glob.format(table=name)).parquet(source.rstrip("/"))
    # A pattern that matches the name alone: a plain path would have to be a folder.
    return reader.parquet(f"{table_path(source, name)[:-1]}[t]")
