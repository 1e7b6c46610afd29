"""Results published version by version, such as the ranking a stream
refreshes after every trigger.

Each version's rows are written to a new folder and then a commit record
names that folder.  Readers take the newest committed version, so they never
see a half-written result; publishing a version that is already committed
(a replayed micro-batch) changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from fleetscope.sources.commits import CommitLog

_COMMIT_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("path", T.StringType())]
)


class PublishedResult:
    """A folder of committed result versions, stored in ``fmt``."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet") -> None:
        self.spark = spark
        self.fmt = fmt
        self.folder = folder.rstrip("/")
        self._log = CommitLog(spark, self.folder, _COMMIT_SCHEMA)

    def commits(self) -> list[Row]:
        """Commit records in version order; a publisher reads them once and
        then keeps them in memory (one publisher per folder)."""
        return self._log.records()

    def publish(self, df: DataFrame, version: int | None = None) -> bool:
        """Write ``df`` as ``version`` unless that version is committed;
        without a version, as the one after the newest."""
        commits = self.commits()
        if version is None:
            version = commits[-1].version + 1 if commits else 0
        if any(r.version == version for r in commits):
            return False
        path = f"{self.folder}/data/{version:012d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").format(self.fmt).save(path)
        self._log.add(version=version, path=path)
        return True

    def latest(self) -> DataFrame | None:
        """The newest committed version, or None before the first."""
        commits = self.commits()
        if not commits:
            return None
        return self.spark.read.format(self.fmt).load(commits[-1].path)
