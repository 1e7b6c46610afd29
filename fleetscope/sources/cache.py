"""Tables kept in cluster memory for several queries.

Only the columns the queries need are cached, at ``MEMORY_AND_DISK`` so
partitions that do not fit in executor memory spill to local disk instead
of being recomputed; a lost executor's cached blocks are rebuilt from the
source by lineage.  The caller decides the scope: everything is unpersisted
when the ``with`` block ends.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from fleetscope.sources.tables import TableSource


class CachedTables:
    """``with CachedTables(source, {"flights": (...), ...}) as t: t["flights"]``."""

    def __init__(
        self,
        source: TableSource,
        columns: dict[str, tuple[str, ...] | None],
        level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    ) -> None:
        self.source = source
        self.columns = columns
        self.level = level
        self.tables: dict[str, DataFrame] = {}

    def __enter__(self) -> "CachedTables":
        for name, cols in self.columns.items():
            df = self.source.full(name) if cols is None else self.source.table(name, *cols)
            self.tables[name] = df.persist(self.level)
        return self

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def __exit__(self, *exc) -> None:
        for df in self.tables.values():
            df.unpersist()
        self.tables.clear()
