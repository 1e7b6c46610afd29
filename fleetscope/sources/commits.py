"""Commit records of a folder that readers must never see half written.

Each record is a row of JSON in its own file of one ``commits`` folder.  A
file appears there only when it is complete, and what a stopped writer leaves
behind is neither read nor in the way of the next try.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import types as T


class CommitLog:
    """The records of one folder, in version order.

    One writer at a time is assumed; it reads the log once and then keeps it
    in memory.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType) -> None:
        self.spark = spark
        self.path = f"{folder}/commits"
        self.schema = schema
        self._records: list[Row] | None = None

    def records(self) -> list[Row]:
        if self._records is None:
            try:
                df = self.spark.read.schema(self.schema).json(self.path)
                self._records = df.orderBy("version").collect()
            except AnalysisException as exc:
                if exc.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._records = []
        return list(self._records)

    def add(self, **record) -> None:
        """Commit one record; ``version`` must be greater than all before."""
        row = tuple(record[name] for name in self.schema.names)
        self.spark.createDataFrame([row], self.schema).coalesce(1).write.mode("append").json(self.path)
        self._records = [*self.records(), Row(**record)] if self._records is not None else None
