"""Latest report per key.

Reports of one flight arrive in different files, so finding the current
report needs one shuffle on the flight id.  It is planned as a grouped
``max`` of a struct led by the ordering column.  Few reports repeat a flight,
so they are shuffled as they are: aggregating them before, too, would sort
them twice to save little.  Callers project only the columns they need first,
which keeps the shuffle narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return False
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    return True


def latest_per_key(df: DataFrame, key: str = "flight_id", order: str = "reported_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, columns in
    their original order.

    Rows equal in ``key`` and ``order`` must be equal in every column (true of
    flight reports), so which of them is kept does not change the result.
    """
    others = [c for c in df.columns if c not in (key, order)]
    if all(_orderable(f.dataType) for f in df.schema.fields):
        newest = F.max(F.struct(order, *others)).alias("_latest")
        picked = df.repartition(key).groupBy(key).agg(newest)
        return picked.select(
            *[F.col(key) if c == key else F.col("_latest").getField(c).alias(c) for c in df.columns]
        )
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_latest", F.row_number().over(w)).where("_latest = 1").drop("_latest")
