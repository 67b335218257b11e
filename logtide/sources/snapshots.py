"""Snapshots of a table that a few keys can be looked up in without reading it all.

Keys are dealt to folders by their hash, so a lookup opens only the folders of its keys.
In each folder the rows are sorted by key and carry a Bloom filter, which lets Parquet skip
row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

FOLDERS = 256
_FOLDER = "key_folder"
# Spark hands Parquet the values of a longer list only as one range from lowest to highest.
VALUES_PER_FILTER = 10


def _folder_of(key: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(folders)).cast("int")


def write_snapshot(table: DataFrame, path: str, key: str, folders: int = FOLDERS) -> None:
    """Writes ``table``, which holds each ``key`` once, as a snapshot.

    A table of some terabytes needs more ``folders``; lookups must name the same number.
    """
    (table.withColumn(_FOLDER, _folder_of(F.col(key), folders)).repartition(_FOLDER)
     .sortWithinPartitions(_FOLDER, key).write.mode("overwrite").partitionBy(_FOLDER)
     .option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path))


def look_up(spark: SparkSession, path: str, key: str, values: Sequence, folders: int = FOLDERS) -> DataFrame:
    """Rows of the snapshot whose ``key`` is one of ``values``.

    Meant for up to some hundred values; join with the snapshot for more.
    """
    snapshot = spark.read.parquet(path)
    wanted = [F.lit(v).cast(snapshot.schema[key].dataType) for v in values]
    among = F.lit(False)
    for start in range(0, len(wanted), VALUES_PER_FILTER):
        among = among | F.col(key).isin(wanted[start:start + VALUES_PER_FILTER])
    return snapshot.where(F.col(_FOLDER).isin([_folder_of(v, folders) for v in wanted]) & among).drop(_FOLDER)
