"""Airports: their importance in the flight network, and how busy they are at
each hour of their own clocks."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.flight import minutes_between
from fleetscope.operators.dedup import latest_per_key
from fleetscope.session import stored
from fleetscope.sources.tables import TableSource

#: Steps between two stored rounds of the ranking.
STEPS = 4
#: Names in the time zone database that the JVM lacks, with their equals.
ZONE_ALIASES = {"ROC": "Asia/Taipei", "Factory": "UTC"}


def _flown(flights: DataFrame, *columns: str) -> DataFrame:
    latest = latest_per_key(flights.select("flight_id", "reported_at", "actual_departure", *columns))
    return latest.where(F.col("actual_departure").isNotNull())


def airport_network_importance(flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """Airports ranked by where flights lead: each airport passes ``damping`` of
    its importance on along its departing flights, and all share the rest.

    What airports without departures hold is shared equally, as is the rest, so
    both only scale the result: solving x = 1 + damping * (x passed on) and
    dividing by the total gives it.  Flights are counted per route first; a
    round works on one row per airport and route.

    All x start at their mean in a network where every airport has departures,
    and are scaled after each round so that their total fits the equation.
    What is left to settle is how they differ, which takes a few steps where
    airports are well connected.  Rounds end when the last change is at most
    ``tolerance`` everywhere.  No x is then off by more than that part of
    itself: a change of 1 everywhere, passed on for ever, adds up to x.
    """
    routes = stored(
        _flown(flights, "origin", "destination").groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("n")),
        "airport_routes",
    )
    ends = routes.select(F.explode(F.array(
        F.struct(F.col("origin").alias("airport_code"), F.col("n").alias("outbound"), F.lit(0).alias("inbound")),
        F.struct(F.col("destination").alias("airport_code"), F.lit(0).alias("outbound"), F.col("n").alias("inbound")),
    )).alias("end")).select("end.*")
    airports = stored(
        ends.groupBy("airport_code").agg(F.sum("outbound").alias("n_outbound"), F.sum("inbound").alias("n_inbound")),
        "airports",
    )
    shares = stored(
        routes.join(airports, routes["origin"] == airports["airport_code"]).select(
            "origin", "destination", (F.col("n") / F.col("n_outbound") * damping).alias("share")
        ),
        "route_shares",
    )
    weights = airports.select("airport_code", F.lit(1 / (1 - damping)).alias("x"))
    while True:
        for _ in range(STEPS):
            passed = (
                weights.join(shares, F.col("airport_code") == F.col("origin"))
                .groupBy(F.col("destination").alias("airport_code"))
                .agg(F.sum(F.col("x") * F.col("share")).alias("passed"))
            )
            x = 1 + F.coalesce("passed", F.lit(0.0))
            weights = weights.join(passed, "airport_code", "left").select(
                "airport_code", x.alias("x"), (x - F.col("x")).alias("change")
            )
        weights = stored(weights, "airport_weights")
        total, drift, change = weights.agg(F.sum("x"), F.avg("change"), F.max(F.abs("change"))).first()
        if total is None or change <= tolerance:
            break
        weights = weights.select("airport_code", (1 + (F.col("x") - 1) / (1 - drift)).alias("x"))
    return weights.join(airports, "airport_code").select(
        "airport_code", (F.col("x") / F.lit(total)).alias("importance"), "n_outbound", "n_inbound"
    )


def airport_hourly_congestion(flights: DataFrame, airport_time_zones: DataFrame) -> DataFrame:
    """Departures and their mean delay per origin and hour of day, as clocks at
    the origin show it at the scheduled departure.

    The hour is NULL where the origin's time zone is unknown or its name is not
    exactly one of the IANA database's.  The session's time zone has no effect.
    """
    known = sorted(zoneinfo.available_timezones() - {"localtime"})
    zones = airport_time_zones.where(F.col("time_zone").isin(known)).replace(ZONE_ALIASES, subset=["time_zone"])
    flown = _flown(flights, "origin", "scheduled_departure").join(
        zones, F.col("origin") == F.col("airport_code"), "left"
    )
    # Shifted by the zone's offset, so that whole UTC hours are local ones.
    local = F.unix_micros(F.from_utc_timestamp("scheduled_departure", F.col("time_zone")))
    hour = F.pmod(F.floor(local / 3_600_000_000), F.lit(24)).cast("int")
    return flown.groupBy("origin", hour.alias("local_hour")).agg(
        F.count(F.lit(1)).alias("n_departures"),
        F.avg(minutes_between("scheduled_departure", "actual_departure")).alias("avg_departure_delay_min"),
    )


# Jobs over a folder of tables ------------------------------------------------


def airport_network_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_network_importance(TableSource(spark, data_dir).read("flights"))


def airport_hourly_congestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = TableSource(spark, data_dir)
    return airport_hourly_congestion(src.read("flights"), src.full("airport_time_zones"))


# The same result stated in DuckDB SQL over the tables as views, for tests -----

AIRPORT_HOURLY_CONGESTION_SQL = """
WITH flown AS (
    SELECT * FROM (
      SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
    ) WHERE actual_departure IS NOT NULL
  ),
  zones AS (
    SELECT airport_code, time_zone FROM airport_time_zones
    WHERE time_zone IN (SELECT name FROM pg_timezone_names())
  )
SELECT origin,
  CAST(extract(hour FROM CAST(scheduled_departure AS TIMESTAMPTZ) AT TIME ZONE time_zone) AS INTEGER) AS local_hour,
  count(*) AS n_departures,
  avg((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 6e7) AS avg_departure_delay_min
FROM flown LEFT JOIN zones ON origin = airport_code
GROUP BY 1, 2
"""
