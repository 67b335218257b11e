"""Sinks: output tables, partitioned route folders and versioned tables.

Spark's file writes are all-or-nothing per job, so a failed write fails the
job and a retried overwrite of the same folder leaves the same content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if nothing is there; any other fault is raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Writes ``df`` as a Parquet table folder and returns the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


class VersionedTable:
    """A table folder rewritten copy-on-write, one complete version at a time.

    Version ``n`` is written under ``data/version=n`` and becomes visible only
    when its commit marker lands under ``_commits``.  Rewriting version ``n``
    from version ``n - 1`` is deterministic, so a retried or replayed batch
    leaves the table unchanged.  Readers see the highest committed version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _committed(self):
        return read_if_present(self.spark, f"{self.path}/_commits/*", "version long")

    def latest_version(self, below: int | None = None) -> int | None:
        commits = self._committed()
        if commits is None:
            return None
        if below is not None:
            commits = commits.where(F.col("version") < below)
        return commits.agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path}/data/version={v}")

    def read_below(self, version: int, schema: str) -> DataFrame:
        """The last version committed before ``version``; empty if there is none."""
        below = self.latest_version(below=version)
        return self.spark.createDataFrame([], schema) if below is None else self.read(below)

    def commit(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/data/version={version}")
        (self.spark.range(1).select(F.lit(version).cast("long").alias("version"))
         .write.mode("overwrite").parquet(f"{self.path}/_commits/v={version}"))


class DeltaTable:
    """A table that small changes are added to, and that is put together when it is read.

    Version ``n`` writes only its own rows.  ``merge`` turns the rows of several versions
    into the table: the latest row of each key, say, or the sum of its counts; merging
    what is merged must change nothing.  Versions are folded together every ``fold_every``
    numbers, so a reader takes one fold and the few versions after it.  Folds are folders
    ``0``, ``1`` and so on under the table's path; all but the last two may be deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame],
                 fold_every: int = 20):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.merge, self.fold_every = merge, fold_every

    def read(self, below: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """The table after all versions, or all those smaller than ``below``.

        With ``among``, only rows whose values in its columns occur there are put together.
        """
        folds = read_if_present(self.spark, f"{self.path}/_folds/*", "fold long")
        fold = 0 if below is None else max(below - 1, 0) // self.fold_every
        if below is None and folds is not None:
            fold = folds.agg(F.max("fold")).first()[0]
        rows = self.spark.createDataFrame([], self.schema)
        while True:
            added = read_if_present(self.spark, f"{self.path}/{fold}/versions", f"{self.schema}, version long")
            if added is not None:
                added = added if below is None else added.where(F.col("version") < below)
                rows = rows.unionByName(added.drop("version"))
            start = read_if_present(self.spark, f"{self.path}/{fold}/start", self.schema) if fold else None
            if start is not None:
                rows = rows.unionByName(start)
            if start is not None or not fold:
                return self.merge(rows if among is None else rows.join(among, among.columns, "left_semi"))
            fold -= 1

    def commit(self, changes: DataFrame, version: int) -> None:
        """Adds ``changes`` as ``version``; doing so again replaces them."""
        fold = version // self.fold_every
        if read_if_present(self.spark, f"{self.path}/_folds/{fold}", "fold long") is None:
            if fold:
                self.read(below=fold * self.fold_every).write.mode("overwrite").parquet(f"{self.path}/{fold}/start")
            (self.spark.range(1).select(F.lit(fold).cast("long").alias("fold"))
             .write.mode("overwrite").parquet(f"{self.path}/_folds/{fold}"))
        changes.write.mode("overwrite").parquet(f"{self.path}/{fold}/versions/version={version}")
