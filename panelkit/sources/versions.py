"""Versions of a table that are kept side by side, each one complete or not there at all."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT = "version string, folder string, committed_at timestamp"


class TableVersions:
    """Named versions of one table below the folder ``root``.

    The rows of a version go to a folder of their own. Only then is one row
    appended to the table of commits, which makes the version visible. A run
    that stops before that leaves rows that nobody reads, and the next run
    writes the version again. A version that is there is never replaced; of two
    runs that commit the same one, the first counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def folders(self) -> dict[str, str]:
        """The committed versions and their folders: one entry for every refresh so far."""
        try:
            commits = self.spark.read.schema(COMMIT).parquet(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        first = commits.groupBy("version").agg(F.min_by("folder", F.struct("committed_at", "folder")).alias("folder"))
        return {r["version"]: r["folder"] for r in first.collect()}

    def read(self, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/rows/{self.folders()[version]}")

    def add(self, version: str, rows: DataFrame) -> DataFrame:
        """Write and commit ``rows`` as ``version`` unless it is there; return the version as stored."""
        if version not in self.folders():
            folder = uuid.uuid4().hex
            rows.write.mode("errorifexists").parquet(f"{self.root}/rows/{folder}")
            self.commit(version, folder)
        return self.read(version)

    def commit(self, version: str, folder: str) -> None:
        row = self.spark.range(1).select(F.lit(version).alias("version"), F.lit(folder).alias("folder"),
                                         F.current_timestamp().alias("committed_at"))
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
