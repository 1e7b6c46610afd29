"""Joins of the flight fact table to its dimension tables.

The fact is first counted per join key, which collapses hot keys and leaves
one weighted row for each distinct key.  How the join then runs is left to
Spark, which knows the real sizes: a side below
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, any other shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT = "_weight"


def weighted(fact: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` once each, with the number of fact rows as ``_weight``."""
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias(WEIGHT))
