"""A table holding one row per key, maintained by merging batches of rows.

The table is a base snapshot plus the deltas merged since.  A merge writes
only its batch's newest row per key as a delta, so its cost follows the
batch, not the table.  Readers take, per key, the row with the greatest
ordering value over the snapshot and the deltas; since the greatest value
wins whatever the order of arrival, a batch holding an older or equal report
for a stored key changes nothing, and the result does not depend on how
rows were split into batches.  Every ``compact_every`` merges the deltas are
folded into a new snapshot.

A delta or snapshot becomes visible only when its commit record is written,
so a merge is all-or-nothing: a stop between the two leaves files that
readers never see, and the batch is merged again on restart.  Commit records
carry the batch id, so merging a batch that is already committed changes
nothing, and a restarted loader continues with the first batch that has no
commit.

Layout under the table folder::

    deltas/<version>-<attempt>/      parquet, newest row per key of one batch
    snapshots/<version>-<attempt>/   parquet, the whole table, hash-partitioned
                                     and sorted by key
    commits/                         JSON records: version, batch id, kind, path

One writer at a time is assumed; it keeps the commit log in memory after
reading it once.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.operators.dedup import latest_per_key
from fleetscope.sources.commits import CommitLog

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)
DELTA = "delta"
SNAPSHOT = "snapshot"
DEFAULT_COMPACT_EVERY = 16


class KeyedTable:
    """One row per ``key``: the row with the greatest ``order`` seen so far."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        order: str,
        schema: T.StructType,
        compact_every: int = DEFAULT_COMPACT_EVERY,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.key = key
        self.order = order
        self.schema = schema
        self.compact_every = compact_every
        self._log = CommitLog(spark, self.folder, _COMMIT_SCHEMA)

    # commit log ---------------------------------------------------------------

    def commits(self) -> list[Row]:
        """Commit records in version order."""
        return self._log.records()

    def committed_batches(self) -> set[str]:
        return {r.batch_id for r in self.commits() if r.batch_id is not None}

    def _commit(self, version: int, batch_id: str | None, kind: str, path: str) -> None:
        self._log.add(version=version, batch_id=batch_id, kind=kind, path=path)

    def _next_version(self) -> int:
        log = self.commits()
        return (log[-1].version + 1) if log else 1

    # reading ------------------------------------------------------------------

    def _live_parts(self) -> tuple[str | None, list[str]]:
        log = self.commits()
        base = None
        deltas: list[str] = []
        for r in log:
            if r.kind == SNAPSHOT:
                base, deltas = r.path, []
            else:
                deltas.append(r.path)
        return base, deltas

    def current(self) -> DataFrame:
        """The current table (empty, with the table's schema, before any merge)."""
        base, deltas = self._live_parts()
        parts = ([base] if base else []) + deltas
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*parts)
        if len(parts) == 1:
            # A snapshot or a single delta already holds one row per key.
            return rows
        return latest_per_key(rows, self.key, self.order)

    # merging ----------------------------------------------------------------

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge ``batch`` unless ``batch_id`` is already committed.

        Returns True when the batch was committed now.
        """
        if batch_id in self.committed_batches():
            return False
        version = self._next_version()
        newest = latest_per_key(batch.select(*self.schema.names), self.key, self.order)
        path = f"{self.folder}/deltas/{version:09d}-{uuid.uuid4().hex}"
        newest.write.mode("errorifexists").parquet(path)
        self._commit(version, batch_id, DELTA, path)
        if len(self._live_parts()[1]) >= self.compact_every:
            self.compact()
        return True

    def compact(self) -> None:
        """Fold the committed deltas into a new snapshot."""
        base, deltas = self._live_parts()
        if not deltas:
            return
        version = self._next_version()
        path = f"{self.folder}/snapshots/{version:09d}-{uuid.uuid4().hex}"
        (
            self.current()
            .repartition(self.key)
            .sortWithinPartitions(self.key)
            .write.mode("errorifexists")
            .parquet(path)
        )
        self._commit(version, None, SNAPSHOT, path)


def merge_in_order(table: KeyedTable, batches: list[tuple[str, DataFrame]]) -> int:
    """Merge ``batches`` in the given order, skipping committed ones; returns
    how many were merged now.  After a stop, calling it again resumes with
    the first batch that has no commit."""
    done = table.committed_batches()
    merged = 0
    for batch_id, df in batches:
        if batch_id in done:
            continue
        if table.merge(df, batch_id):
            merged += 1
    return merged


def month_batches(df: DataFrame, ts_col: str) -> list[tuple[str, DataFrame]]:
    """Split ``df`` into batches by UTC calendar month of ``ts_col``, in month
    order.  Only the distinct months reach the Spark driver; each batch is a
    range filter on ``ts_col`` that the Parquet scan can use to skip data."""
    from fleetscope.functions.flight import utc_month

    months = [r[0] for r in df.select(utc_month(ts_col).alias("m")).distinct().orderBy("m").collect()]
    batches = []
    for m in months:
        start = datetime.datetime(m.year, m.month, 1, tzinfo=datetime.timezone.utc)
        end = datetime.datetime(
            m.year + m.month // 12, m.month % 12 + 1, 1, tzinfo=datetime.timezone.utc
        )
        lower = F.timestamp_micros(F.lit(_epoch_micros(start)))
        upper = F.timestamp_micros(F.lit(_epoch_micros(end)))
        batches.append((m.isoformat(), df.where((F.col(ts_col) >= lower) & (F.col(ts_col) < upper))))
    return batches


def _epoch_micros(ts: datetime.datetime) -> int:
    delta = ts - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
