"""What happened to single aircraft over time: who operated them when, and
whether they were registered while they flew.

Placeholder tail numbers stand for many aircraft and can hold a large part of
all flights, so no query here sorts or compares all flights of a tail in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.flight import utc_date
from fleetscope.operators.dedup import latest_per_key
from fleetscope.operators.sequence import equal_runs
from fleetscope.session import stored
from fleetscope.sources.tables import TableSource


def tail_operator_periods(flights: DataFrame) -> DataFrame:
    """The unbroken periods in which one carrier flew an aircraft, over each
    flight's latest report: an aircraft that returns to an earlier carrier
    starts a new period.  Flights that did not depart, or lack a tail or
    carrier, do not count."""
    columns = ("flight_id", "reported_at", "carrier_code", "tail_number", "actual_departure")
    flown = latest_per_key(flights.select(*columns)).dropna(subset=["tail_number", "carrier_code", "actual_departure"])
    periods = equal_runs(
        flown, "tail_number", "carrier_code", ["actual_departure", "flight_id"], utc_date("actual_departure")
    )
    return periods.select(
        "tail_number",
        "carrier_code",
        F.col("first.flight_id").alias("first_flight_id"),
        F.col("first.actual_departure").alias("first_departure"),
        F.col("last.actual_departure").alias("last_departure"),
        F.col("n").alias("n_flights"),
    )


def unregistered_spans(periods: DataFrame) -> DataFrame:
    """When each aircraft was out of the registry after having been in it:
    tailnum, ``since``, ``until`` (exclusive, NULL if for good) and
    ``deregistered_on``, the last day before or at ``since`` on which a period
    ended.

    Periods may overlap or repeat: starts and ends are summed per day, and an
    aircraft is out of the registry while no period is open.
    """
    begins, ends = F.col("registered_on"), F.col("deregistered_on")
    covers = F.when(ends.isNull() | (ends > begins), 1).otherwise(0)
    moves = F.array(
        F.struct(begins.alias("day"), covers.alias("opened"), F.lit(None).cast("date").alias("ended")),
        F.struct(ends.alias("day"), (-covers).alias("opened"), ends.alias("ended")),
    )
    days = (
        periods.where(F.col("tailnum").isNotNull() & begins.isNotNull())
        .select("tailnum", F.explode(moves).alias("move"))
        .where("move.day IS NOT NULL")
        .groupBy("tailnum", "move.day")
        .agg(F.sum("move.opened").alias("opened"), F.max("move.ended").alias("ended"))
    )
    along = Window.partitionBy("tailnum").orderBy("day")
    return (
        days.select(
            "tailnum",
            F.col("day").alias("since"),
            F.lead("day").over(along).alias("until"),
            F.sum("opened").over(along).alias("open"),
            F.max("ended").over(along).alias("deregistered_on"),
        )
        .where((F.col("open") == 0) & F.col("deregistered_on").isNotNull())
        .drop("open")
    )


def flights_after_deregistration(flights: DataFrame, registration_periods: DataFrame) -> DataFrame:
    """Flights flown by aircraft that had left the registry and were not
    registered again by that day, with the last day they left it.

    Each tail has few spans out of the registry and they never overlap, so a
    flight meets few of them and matches at most one.
    """
    columns = ("flight_id", "reported_at", "carrier_code", "tail_number", "flight_date", "actual_departure")
    flown = latest_per_key(flights.select(*columns)).where(
        F.col("actual_departure").isNotNull() & F.col("tail_number").isNotNull()
    )
    day = F.col("flight_date")
    out = (F.col("tail_number") == F.col("tailnum")) & (day >= F.col("since"))
    out = out & (F.col("until").isNull() | (day < F.col("until")))
    # Stored, so that Spark may split the flights of a hot tail in this join.
    spans = stored(unregistered_spans(registration_periods), "unregistered_spans")
    return flown.join(spans, out).select(
        "flight_id", "carrier_code", "tail_number", "flight_date", "deregistered_on"
    )


# Jobs over a folder of tables ------------------------------------------------


def tail_operator_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tail_operator_periods(TableSource(spark, data_dir).read("flights"))


def flights_after_deregistration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = TableSource(spark, data_dir)
    return flights_after_deregistration(src.read("flights"), src.full("registration_periods"))


# The same results stated in DuckDB SQL over the tables as views, for tests ----

_FLOWN = """
  flown AS (
    SELECT * FROM (
      SELECT * FROM flights
      QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
    ) WHERE actual_departure IS NOT NULL
  )"""

TAIL_OPERATOR_PERIODS_SQL = f"""
WITH {_FLOWN},
  numbered AS (
    SELECT *,
      row_number() OVER (PARTITION BY tail_number ORDER BY actual_departure, flight_id)
      - row_number() OVER (PARTITION BY tail_number, carrier_code ORDER BY actual_departure, flight_id) AS run
    FROM flown WHERE tail_number IS NOT NULL AND carrier_code IS NOT NULL
  )
SELECT tail_number, carrier_code, arg_min(flight_id, (actual_departure, flight_id)) AS first_flight_id,
  min(actual_departure) AS first_departure, max(actual_departure) AS last_departure, count(*) AS n_flights
FROM numbered GROUP BY tail_number, carrier_code, run
"""

FLIGHTS_AFTER_DEREGISTRATION_SQL = f"""
WITH {_FLOWN}
SELECT f.flight_id, f.carrier_code, f.tail_number, f.flight_date, max(p.deregistered_on) AS deregistered_on
FROM flown f JOIN registration_periods p ON p.tailnum = f.tail_number AND p.deregistered_on <= f.flight_date
WHERE NOT EXISTS (
  SELECT 1 FROM registration_periods q
  WHERE q.tailnum = f.tail_number AND q.registered_on <= f.flight_date
    AND (q.deregistered_on IS NULL OR q.deregistered_on > f.flight_date)
)
GROUP BY 1, 2, 3, 4
"""
