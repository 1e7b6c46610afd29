"""Approximate per-carrier statistics with stated error bounds.

Distinct counts use HyperLogLog sketches, near exact for small sets, and quantiles use Greenwald-Khanna
summaries; both are merged map-side, so a carrier holding a large share of
all flights only ships a fixed-size sketch per partition through the
shuffle.  Heavy hitters are counted exactly with map-side combining, which
meets any stated error bound at the cost of one row per distinct tail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.flight import minutes_between
from fleetscope.operators.dedup import latest_per_key
from fleetscope.sources.tables import TableSource

# Base-2 logarithm of the sketches' size.  Their standard error is below 1%.
DISTINCT_LG_SIZE = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
HEAVY_SHARE = 0.01


def _distinct(text: Column, lg_size: int) -> Column:
    # Sketches ignore empty strings, hence the letter in front.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("x"), text), lg_size)).cast("double")


def approx_distinct_tails_per_carrier(flights: DataFrame, lg_size: int = DISTINCT_LG_SIZE) -> DataFrame:
    """Estimated distinct non-NULL tail numbers per non-NULL carrier code."""
    return (
        flights.where(F.col("carrier_code").isNotNull())
        .groupBy("carrier_code")
        .agg(_distinct(F.col("tail_number"), lg_size).alias("n_tails_est"))
    )


def approx_distinct_routes_per_carrier(flights: DataFrame, lg_size: int = DISTINCT_LG_SIZE) -> DataFrame:
    """Estimated distinct (origin, destination) pairs per non-NULL carrier."""
    route = F.to_json(F.struct("origin", "destination"))
    return (
        flights.where(F.col("carrier_code").isNotNull())
        .groupBy("carrier_code")
        .agg(_distinct(route, lg_size).alias("n_routes_est"))
    )


def approx_arrival_delay_quantiles(
    flights: DataFrame, accuracy: int = QUANTILE_ACCURACY, deduplicated: bool = False
) -> DataFrame:
    """Per carrier over current reports that arrived: exact arrival count and
    approximate 50th, 90th and 99th percentile arrival delay in minutes.
    Each returned quantile is one of the group's delays.  With
    ``deduplicated``, ``flights`` already holds one current report per flight."""
    latest = flights.select(
        "flight_id", "reported_at", "carrier_code", "scheduled_arrival", "actual_arrival"
    )
    if not deduplicated:
        latest = latest_per_key(latest)
    latest = latest.where(F.col("carrier_code").isNotNull() & F.col("actual_arrival").isNotNull())
    delay = minutes_between("scheduled_arrival", "actual_arrival")
    q = F.percentile_approx(delay, list(QUANTILES), accuracy)
    return (
        latest.groupBy("carrier_code")
        .agg(F.count(F.lit(1)).alias("n_arrived"), q.alias("_q"))
        .select(
            "carrier_code",
            "n_arrived",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def busiest_tails(flights: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Tail numbers holding at least ``share`` of the flight reports that
    carry a tail number, with their report counts.

    The total is one scalar aggregate; per-tail counts are combined map-side,
    so a tail holding a third of all reports is still summed in parallel.
    """
    tails = flights.select("tail_number").where(F.col("tail_number").isNotNull())
    total = tails.count()
    counts = tails.groupBy("tail_number").agg(F.count(F.lit(1)).alias("n_rows_est"))
    return counts.where(F.col("n_rows_est") >= F.lit(share * total))


# Jobs over a folder of tables ------------------------------------------------


def approx_distinct_tails_per_carrier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_tails_per_carrier(
        TableSource(spark, data_dir).table("flights", "carrier_code", "tail_number")
    )


def approx_distinct_routes_per_carrier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_routes_per_carrier(
        TableSource(spark, data_dir).table("flights", "carrier_code", "origin", "destination")
    )


def approx_arrival_delay_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_arrival_delay_quantiles(
        TableSource(spark, data_dir).table(
            "flights", "flight_id", "reported_at", "carrier_code", "scheduled_arrival", "actual_arrival"
        )
    )


def approx_busiest_tails_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail numbers holding at least one percent of the reports that carry a tail."""
    return busiest_tails(TableSource(spark, data_dir).table("flights", "tail_number"))
