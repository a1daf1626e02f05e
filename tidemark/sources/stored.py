"""A Parquet table that jobs replace as a whole while others read it."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import path_exists, remove_path


class StoredTable:
    """Numbered versions of a table under ``path``; readers get the last complete one.

    A version counts once all of its files are written, so a job that fails half-way changes
    nothing, and a query that still reads the version before goes on undisturbed. One job at
    a time may write. Old versions stay until the owner of the folder removes them; with
    ``keep``, only the last ``keep`` of those that this object has written stay.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keep: int | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._keep, self._written = keep, []

    def _versions(self) -> list[int]:
        if not path_exists(self.spark, self.path):
            return []
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        entries = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        names = [re.fullmatch(r"version-(\d+)", entry.getPath().getName()) for entry in entries]
        return sorted(int(name[1]) for name in names if name)

    def current(self) -> DataFrame:
        """The table as last replaced; empty before the first time."""
        for version in reversed(self._versions()):
            if path_exists(self.spark, f"{self.path}/version-{version}/_SUCCESS"):
                return self.spark.read.schema(self.schema).parquet(f"{self.path}/version-{version}")
        return self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows``, which may be computed from the current version, the next one."""
        version = max(self._versions(), default=0) + 1
        rows.write.parquet(f"{self.path}/version-{version}")
        self._written.append(version)
        while self._keep and len(self._written) > self._keep:
            remove_path(self.spark, f"{self.path}/version-{self._written.pop(0)}")
        return self.current()
