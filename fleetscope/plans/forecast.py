"""How late a flight will arrive, predicted when it departs."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.flight import minutes_between
from fleetscope.operators.dedup import latest_per_key
from fleetscope.session import stored
from fleetscope.sources.tables import TableSource

#: Flights that an average over one carrier or route must outweigh.
CAUTION = 50
_KEYS = {"by_carrier": ["carrier_code"], "by_route": ["origin", "destination"]}


def _habits(learning: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The mean time that flights of each ``keys`` lose on their way, drawn
    towards none where flights are few."""
    lost = F.col("arrival_delay_min") - F.col("departure_delay_min")
    return learning.dropna(subset=keys).groupBy(*keys).agg((F.sum(lost) / (F.count(lost) + CAUTION)).alias(name))


def arrival_delay_forecast(flights: DataFrame, start: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """The predicted and the actual arrival delay of every flight that departed
    from ``start`` on: flight_id, arrival_delay_min, predicted_delay_min.

    A linear model with a robust loss learns from the earlier flights.  It sees
    what is known at departure: the delay so far, the planned duration, hour
    and weekday, and what flights of that carrier and route usually lose on
    their way (nothing, where either is new or missing).  Without an earlier
    flight that arrived, the delay at departure is the prediction.
    """
    columns = (
        "flight_id", "reported_at", "flight_date", "carrier_code", "origin", "destination",
        "scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival",
    )
    planned, hour = minutes_between("scheduled_departure", "scheduled_arrival"), F.unix_micros("scheduled_departure") / 3.6e9
    flown = stored(
        latest_per_key(flights.select(*columns)).where(F.col("actual_departure").isNotNull()).select(
            "flight_id", "flight_date", "carrier_code", "origin", "destination",
            minutes_between("scheduled_arrival", "actual_arrival").alias("arrival_delay_min"),
            minutes_between("scheduled_departure", "actual_departure").alias("departure_delay_min"),
            planned.alias("planned_min"),
            F.sin(hour * (3.141592653589793 / 12)).alias("hour_sin"),
            F.cos(hour * (3.141592653589793 / 12)).alias("hour_cos"),
            (F.weekday("flight_date") >= 5).cast("double").alias("weekend"),
        ),
        "flown_flights",
    )
    learning = flown.where((F.col("flight_date") < F.lit(start)) & F.col("arrival_delay_min").isNotNull())
    coming = flown.where(F.col("flight_date") >= F.lit(start))
    if learning.isEmpty():
        return coming.select("flight_id", "arrival_delay_min", F.col("departure_delay_min").alias("predicted_delay_min"))
    habits = {name: stored(_habits(learning, keys, name), name) for name, keys in _KEYS.items()}
    features = ["departure_delay_min", "planned_min", "hour_sin", "hour_cos", "weekend", *habits]
    assemble = VectorAssembler(inputCols=features, outputCol="features")

    def described(rows: DataFrame) -> DataFrame:
        for name, known in habits.items():
            rows = rows.join(known, _KEYS[name], "left")
        return assemble.transform(rows.fillna(0.0, subset=list(habits)))

    model = LinearRegression(
        labelCol="arrival_delay_min", predictionCol="predicted_delay_min", loss="huber", maxIter=30, tol=1e-4
    ).fit(described(learning).select("features", "arrival_delay_min"))
    return model.transform(described(coming)).select("flight_id", "arrival_delay_min", "predicted_delay_min")


def arrival_delay_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_delay_forecast(TableSource(spark, data_dir).read("flights"))
