"""Flight counts per aircraft model number (the first three digits of a
registered model), for one manufacturer or for all of them.

Each registry row weighs the number of flights flown under its tailnum.
Flights are reduced to one count per registered tail before meeting the
registry: when the registry's tails pass the broadcast size check they
filter the flight scan by a broadcast semi-join first; otherwise flights are
counted per tail first (map-side combining absorbs hot tails such as
placeholder registrations) and then joined.  Either way the only join with
the registry sees at most one row per tail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.aircraft import model_number
from fleetscope.functions.reports import model_line
from fleetscope.operators.ranking import first_k_per_group
from fleetscope.sources.sinks import write_lines
from fleetscope.sources.tables import TableSource

DEFAULT_MANUFACTURER = "CESSNA"


def flights_per_registered_tail(flights: DataFrame, tails: DataFrame) -> DataFrame:
    """(tail_number, n_tail_flights) for the distinct ``tails.tailnum`` values
    that appear in flights; tails that never flew have no row."""
    tails = tails.select("tailnum").where(F.col("tailnum").isNotNull()).distinct()
    return (
        flights.groupBy("tail_number")
        .agg(F.count(F.lit(1)).alias("n_tail_flights"))
        .join(tails, F.col("tail_number") == F.col("tailnum"), "left_semi")
    )


def registry_weights(
    flights: DataFrame, aircrafts: DataFrame, manufacturer: str | None = DEFAULT_MANUFACTURER
) -> DataFrame:
    """(manufacturer, model, n_tail_flights) per registry row, ``model`` being
    the model number.  With ``manufacturer`` set, only its rows (exact match);
    otherwise every row with a non-NULL manufacturer."""
    if manufacturer is None:
        reg = aircrafts.where(F.col("manufacturer").isNotNull())
    else:
        reg = aircrafts.where(F.col("manufacturer") == F.lit(manufacturer))
    reg = reg.select("tailnum", "manufacturer", model_number("model").alias("model"))
    per_tail = flights_per_registered_tail(flights, reg)
    joined = reg.join(
        per_tail, F.col("tailnum") == F.col("tail_number"), "left"
    )
    return joined.select(
        "manufacturer", "model", F.coalesce("n_tail_flights", F.lit(0)).alias("n_tail_flights")
    )


def _weight(count_unflown: bool) -> Column:
    f = F.col("n_tail_flights")
    if count_unflown:
        return F.when(f == 0, F.lit(1)).otherwise(f)
    return f


def model_order() -> list[Column]:
    """Most flights first, then by model with NULL last."""
    return [F.col("n_flights").desc(), F.col("model").asc_nulls_last()]


def top_models_by_flights(
    flights: DataFrame,
    aircrafts: DataFrame,
    manufacturer: str = DEFAULT_MANUFACTURER,
    k: int | None = 3,
    count_unflown: bool = True,
) -> DataFrame:
    """The ``k`` model numbers of ``manufacturer`` with the most flights:
    (model, n_flights), best first, ties broken by model with NULL last.
    With ``k=None`` every model is returned in that order.

    With ``count_unflown`` (the default) each registered aircraft that never
    flew adds one flight; without it only true flights count.
    """
    weights = registry_weights(flights, aircrafts, manufacturer)
    per_model = weights.groupBy("model").agg(
        F.sum(_weight(count_unflown)).cast("long").alias("n_flights")
    )
    ordered = per_model.orderBy(*model_order())
    return ordered if k is None else ordered.limit(k)


def model_number_flight_counts(
    flights: DataFrame, aircrafts: DataFrame, manufacturer: str = DEFAULT_MANUFACTURER
) -> DataFrame:
    """Every model number of ``manufacturer`` with its registry rows, true
    flights, and flights counting unflown aircraft as one."""
    weights = registry_weights(flights, aircrafts, manufacturer)
    return weights.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_aircraft"),
        F.sum(_weight(False)).cast("long").alias("n_flights"),
        F.sum(_weight(True)).cast("long").alias("n_flights_or_one"),
    )


def top_models_per_manufacturer(flights: DataFrame, aircrafts: DataFrame, k: int = 3) -> DataFrame:
    """For every manufacturer, its ``k`` model numbers with the most flights
    (unflown aircraft count one): (manufacturer, position, model, n_flights)."""
    weights = registry_weights(flights, aircrafts, manufacturer=None)
    per_model = weights.groupBy("manufacturer", "model").agg(
        F.sum(_weight(True)).cast("long").alias("n_flights")
    )
    top = first_k_per_group(per_model, ["manufacturer"], model_order(), k)
    return top.select("manufacturer", F.col("position").cast("int"), "model", "n_flights")


def top_models_lines(top: DataFrame, label: str = "Cessna") -> DataFrame:
    """'<label> <model>\\t<n_flights>' per row, keeping the row order."""
    return top.select(model_line(label, "model", "n_flights").alias("line"), "n_flights", "model")


# Jobs over a folder of tables ------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str, **layout):
    src = TableSource(spark, data_dir, **layout)
    return src.table("flights", "tail_number"), src.table("aircrafts", "tailnum", "manufacturer", "model")


def top_models_by_flights_job(
    spark: SparkSession, data_dir: str, manufacturer: str = DEFAULT_MANUFACTURER, k: int = 3, **layout
) -> DataFrame:
    """The ``k`` model numbers of ``manufacturer`` with the most flights.
    ``layout`` says how the tables are stored, as ``TableSource`` takes it."""
    return top_models_by_flights(*_inputs(spark, data_dir, **layout), manufacturer=manufacturer, k=k)


def top_models_by_flights_flown_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three Cessna model numbers with the most flights, counting true flights only."""
    return top_models_by_flights(*_inputs(spark, data_dir), count_unflown=False)


def model_number_flight_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_number_flight_counts(*_inputs(spark, data_dir))


def top_models_per_manufacturer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_models_per_manufacturer(*_inputs(spark, data_dir))


def top_models_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top Cessna model lines as text, in place of those of the last
    run; return the written lines."""
    lines = top_models_lines(top_models_by_flights(*_inputs(spark, data_dir)))
    return write_lines(lines, "top_models", order_by=model_order())


# The same results stated in DuckDB SQL over the tables as views, for tests ----

TOP_MODELS_BY_FLIGHTS_SQL = """
SELECT regexp_extract(ac.model, '[0-9]{3}', 0) AS model, count(*) AS n_flights
FROM aircrafts ac LEFT JOIN flights f ON f.tail_number = ac.tailnum
WHERE ac.manufacturer = 'CESSNA'
GROUP BY 1
ORDER BY 2 DESC, 1 ASC NULLS LAST
LIMIT 3
"""

TOP_MODELS_BY_FLIGHTS_FLOWN_ONLY_SQL = """
SELECT regexp_extract(ac.model, '[0-9]{3}', 0) AS model, count(f.tail_number) AS n_flights
FROM aircrafts ac LEFT JOIN flights f ON f.tail_number = ac.tailnum
WHERE ac.manufacturer = 'CESSNA'
GROUP BY 1
ORDER BY 2 DESC, 1 ASC NULLS LAST
LIMIT 3
"""

MODEL_NUMBER_FLIGHT_COUNTS_SQL = """
WITH reg AS (
  SELECT row_number() OVER () AS rid, tailnum, regexp_extract(model, '[0-9]{3}', 0) AS model
  FROM aircrafts WHERE manufacturer = 'CESSNA'
),
per_row AS (
  SELECT reg.rid, reg.model, count(f.tail_number) AS f
  FROM reg LEFT JOIN flights f ON f.tail_number = reg.tailnum
  GROUP BY reg.rid, reg.model
)
SELECT model, count(*) AS n_aircraft, CAST(sum(f) AS BIGINT) AS n_flights,
       CAST(sum(CASE WHEN f = 0 THEN 1 ELSE f END) AS BIGINT) AS n_flights_or_one
FROM per_row GROUP BY model
"""

TOP_MODELS_PER_MANUFACTURER_SQL = """
WITH counts AS (
  SELECT ac.manufacturer, regexp_extract(ac.model, '[0-9]{3}', 0) AS model, count(*) AS n_flights
  FROM aircrafts ac LEFT JOIN flights f ON f.tail_number = ac.tailnum
  WHERE ac.manufacturer IS NOT NULL
  GROUP BY 1, 2
),
ordered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY manufacturer
                                    ORDER BY n_flights DESC, model ASC NULLS LAST) AS INTEGER)
            AS position
  FROM counts
)
SELECT manufacturer, position, model, n_flights FROM ordered WHERE position <= 3
"""

TOP_MODELS_REPORT_SQL = """
SELECT 'Cessna ' || coalesce(model, 'None') || chr(9) || CAST(n_flights AS VARCHAR) AS line
FROM (
  SELECT regexp_extract(ac.model, '[0-9]{3}', 0) AS model, count(*) AS n_flights
  FROM aircrafts ac LEFT JOIN flights f ON f.tail_number = ac.tailnum
  WHERE ac.manufacturer = 'CESSNA'
  GROUP BY 1
  ORDER BY 2 DESC, 1 ASC NULLS LAST
  LIMIT 3
)
"""
