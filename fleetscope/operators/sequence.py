"""Pair every row with the next row of its group, in order, without sorting a
whole group in one task.

Groups are split into buckets, such as the days of a timestamp.  Rows are
paired inside each bucket, and the last row of every bucket is paired with the
first row of the group's next non-empty bucket, found from a table of one row
per (group, bucket).  The result is the same as one window over the whole
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, group: str, order: Sequence[str], carry: Sequence[str], bucket: Column) -> DataFrame:
    """Rows that have a successor in their group, each with the successor's
    ``carry`` columns as ``next_<name>``.

    ``order`` must be a total order within each group, and ``bucket`` must not
    decrease along it.
    """
    cols = rows.columns
    sort = [F.col(c) for c in order]
    following = F.struct(*[F.col(c) for c in carry])
    in_bucket = Window.partitionBy(group, "_bucket").orderBy(*sort)
    paired = rows.withColumn("_bucket", bucket).select(
        *cols,
        "_bucket",
        F.lead(following).over(in_bucket).alias("_next"),
        F.when(F.row_number().over(in_bucket) == 1, following).alias("_first"),
    )
    # Each bucket's last row still lacks its successor: the next bucket's first.
    ends = (
        paired.where(F.col("_next").isNull() | F.col("_first").isNotNull())
        .groupBy(group, "_bucket")
        .agg(
            F.first("_first", ignorenulls=True).alias("_first"),
            F.first(F.when(F.col("_next").isNull(), F.struct(*[F.col(c) for c in cols])), ignorenulls=True).alias("_last"),
        )
        .select("_last.*", F.lead("_first").over(Window.partitionBy(group).orderBy("_bucket")).alias("_next"))
    )
    pairs = paired.select(*cols, "_next").unionByName(ends).where(F.col("_next").isNotNull())
    return pairs.select(*cols, *[F.col("_next").getField(c).alias(f"next_{c}") for c in carry])


def equal_runs(rows: DataFrame, group: str, value: str, order: Sequence[str], bucket: Column) -> DataFrame:
    """The longest runs of consecutive rows of a group with the same ``value``:
    group, value, ``first`` and ``last`` (the ``order`` columns of the run's
    ends, as structs) and ``n``, its rows.

    ``order`` must be a total order within each group, ``bucket`` must not
    decrease along it, and ``value`` must not be NULL.  Runs are found inside
    each bucket; only the first and the last run of a bucket can go on in
    another one, so only those are compared across the whole group.
    """
    place = F.struct(*order)
    in_bucket = Window.partitionBy(group, "_bucket").orderBy(*order)
    starts = F.coalesce(F.lag(value).over(in_bucket) != F.col(value), F.lit(True))
    pieces = (
        rows.select(group, value, *order, bucket.alias("_bucket"))
        .withColumn("_starts", starts.cast("int"))
        .withColumn("_run", F.sum("_starts").over(in_bucket))
        .groupBy(group, "_bucket", "_run")
        .agg(
            F.first(value).alias(value),
            F.min(place).alias("first"),
            F.max(place).alias("last"),
            F.count(F.lit(1)).alias("n"),
        )
        .withColumn("_runs", F.max("_run").over(Window.partitionBy(group, "_bucket")))
    )
    inner = (F.col("_run") > 1) & (F.col("_run") < F.col("_runs"))
    # Inner runs are whole already: they keep to their bucket, away from the rest.
    zoned = pieces.withColumn("_zone", F.when(inner, F.col("_bucket")))
    along = Window.partitionBy(group, "_zone").orderBy("first")
    goes_on = (F.col("_run") == 1) & (F.lag(value).over(along) == F.col(value))
    return (
        zoned.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("_period", F.sum("_starts").over(along))
        .groupBy(group, "_zone", "_period")
        .agg(F.first(value).alias(value), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
        .select(group, value, "first", "last", "n")
    )
