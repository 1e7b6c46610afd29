"""The clean flight table that analyses start from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.aircraft import aircraft_label, model_family
from fleetscope.functions.flight import minutes_between
from fleetscope.operators.dedup import latest_per_key
from fleetscope.session import stored
from fleetscope.sources.tables import TableSource

_OUTER_SPACE = r"(?U)^\s+|\s+\z"


def clean_key(c: Column | str) -> Column:
    """Text without outer white space, in upper case; NULL if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(c, _OUTER_SPACE, "")), F.lit(""))


def _lookup(table: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """One row per cleaned ``key``, with its distinct values in binary order.

    The table is stored, so that Spark knows its size and, where it shuffles
    it, may split the other side's hot keys: that takes a join right after a
    shuffle, not one after the grouping done here.
    """
    rows = table.select(clean_key(key).alias(key), value.alias("_value")).dropna()
    return stored(rows.groupBy(key).agg(F.sort_array(F.collect_set("_value")).alias(name)), name)


def flights_conformed(flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Each flight once, by its latest report: cleaned keys and status, the
    names of its airline, the types registered under its tail number, and its
    delays in minutes.

    Names and types are arrays, empty without a match, so a code or tail listed
    twice never multiplies a flight.  Both lookups are one small row per key.
    Where they are too large to broadcast, adaptive execution splits the
    flights of a placeholder tail or hot carrier over tasks.
    """
    columns = (
        "flight_id", "reported_at", "flight_date", "carrier_code", "tail_number", "origin", "destination", "status",
        "scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival",
    )
    current = latest_per_key(flights.select(*columns)).select(
        "flight_id",
        "flight_date",
        *[clean_key(c).alias(c) for c in ("carrier_code", "tail_number", "origin", "destination")],
        F.lower(F.regexp_replace("status", _OUTER_SPACE, "")).alias("status"),
        minutes_between("scheduled_departure", "actual_departure").alias("departure_delay_min"),
        minutes_between("scheduled_arrival", "actual_arrival").alias("arrival_delay_min"),
    )
    names = _lookup(airlines, "carrier_code", F.col("name"), "airline_names")
    types = _lookup(aircrafts, "tailnum", aircraft_label("manufacturer", model_family("model")), "aircraft")
    found = current.join(names, "carrier_code", "left").join(
        types.withColumnRenamed("tailnum", "tail_number"), "tail_number", "left"
    )
    listed = lambda name: F.coalesce(name, F.array().cast("array<string>")).alias(name)
    return found.select(
        "flight_id", "flight_date", "carrier_code", listed("airline_names"), "tail_number", listed("aircraft"),
        "origin", "destination", "status", "departure_delay_min", "arrival_delay_min",
    )


def flights_conformed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean flight table to shared storage and return it."""
    src = TableSource(spark, data_dir)
    return stored(flights_conformed(src.read("flights"), src.full("airlines"), src.full("aircrafts")), "flights_conformed")


# The same result stated in DuckDB SQL over the tables as views, for tests -----

FLIGHTS_CONFORMED_SQL = r"""
WITH latest AS (
    SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
  ),
  names AS (
    SELECT upper(regexp_replace(carrier_code, '^\s+|\s+$', '', 'g')) AS k, list_sort(list(DISTINCT name)) AS v
    FROM airlines WHERE name IS NOT NULL GROUP BY 1
  ),
  types AS (
    SELECT upper(regexp_replace(tailnum, '^\s+|\s+$', '', 'g')) AS k,
      list_sort(list(DISTINCT manufacturer || ' ' || regexp_extract(replace(model, '-', ''), '.+?[0-9]{2}', 0))) AS v
    FROM aircrafts WHERE manufacturer IS NOT NULL AND model IS NOT NULL GROUP BY 1
  ),
  f AS (
    SELECT *,
      nullif(upper(regexp_replace(carrier_code, '^\s+|\s+$', '', 'g')), '') AS c,
      nullif(upper(regexp_replace(tail_number, '^\s+|\s+$', '', 'g')), '') AS t
    FROM latest
  )
SELECT flight_id, flight_date, c AS carrier_code, coalesce(names.v, []) AS airline_names, t AS tail_number,
  coalesce(types.v, []) AS aircraft,
  nullif(upper(regexp_replace(origin, '^\s+|\s+$', '', 'g')), '') AS origin,
  nullif(upper(regexp_replace(destination, '^\s+|\s+$', '', 'g')), '') AS destination,
  lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status,
  (epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 6e7 AS departure_delay_min,
  (epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / 6e7 AS arrival_delay_min
FROM f LEFT JOIN names ON names.k = c LEFT JOIN types ON types.k = t
"""
