"""Per-group ranking, top-k with ties, ordered label lists and global top-k.

Ranking runs on already aggregated counts, so window partitions are small;
a ``rank <= k`` filter is planned by Spark as a window group limit that
prunes rows before the window's shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by_count(
    df: DataFrame, group_cols: Sequence[str], count_col: str, name: str = "rank"
) -> DataFrame:
    """Rank rows within each group by ``count_col`` descending; ties share a
    rank and leave gaps (1, 1, 3).  No tie-break is added."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(count_col).desc())
    return df.withColumn(name, F.rank().over(w))


def top_k_with_ties(
    df: DataFrame, group_cols: Sequence[str], count_col: str, k: int, name: str = "rank"
) -> DataFrame:
    """Rows with rank <= k per group; ties at the cut are all kept."""
    return rank_by_count(df, group_cols, count_col, name).where(F.col(name) <= F.lit(k))


def global_rank_with_ties(df: DataFrame, count_col: str, k: int, name: str = "rank") -> DataFrame:
    """Rows whose rank over the whole input (1 + number of rows with a larger
    count) is at most k.

    Only the k largest distinct counts can qualify.  Their ranks are computed
    on at most k rows (count value, rows holding it) and joined back by
    broadcast, so no window ever sees the whole input in one partition.
    """
    values = (
        df.groupBy(count_col)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .orderBy(F.col(count_col).desc())
        .limit(k)
    )
    above = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(
        count_col,
        (F.lit(1) + F.coalesce(F.sum("_rows").over(above), F.lit(0))).cast("int").alias(name),
    ).where(F.col(name) <= F.lit(k))
    return df.join(F.broadcast(ranks), count_col)


def ordered_labels(
    df: DataFrame, group_cols: Sequence[str], rank_col: str, label_col: str, out: str
) -> DataFrame:
    """One row per group with its labels ordered by rank, then label in
    binary order.  The order is fixed inside the array, so it does not depend
    on how rows reach the aggregation."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col(rank_col), F.col(label_col))))
    return df.groupBy(*group_cols).agg(pairs.getField(label_col).alias(out))


def first_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, name: str = "position"
) -> DataFrame:
    """The first k rows of each group in a total order, numbered 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(k))
