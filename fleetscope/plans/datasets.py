"""Both rankings as one report over a dataset that a user names by its parts:
root folder, prefix, size tier and file format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.plans.models import DEFAULT_MANUFACTURER, model_order, top_models_by_flights, top_models_lines
from fleetscope.plans.rankings import DEFAULT_COUNTRY, airline_top_aircraft, airline_top_aircraft_lines
from fleetscope.sources.tables import EXACT_CSV, TableSource


def dataset_reports(
    flights: DataFrame,
    airlines: DataFrame,
    aircrafts: DataFrame,
    country: str = DEFAULT_COUNTRY,
    k: int = 5,
    manufacturer: str = DEFAULT_MANUFACTURER,
    models_k: int = 3,
) -> DataFrame:
    """Lines of the report ``airlines`` (the most-flown aircraft types of each
    airline of ``country``, by name) and of the report ``models`` (the
    ``models_k`` most-flown models of ``manufacturer``, best first), each
    numbered from 1: report, position, line."""

    def numbered(report: str, lines: DataFrame, *order: Column) -> DataFrame:
        # One line per airline or model, so one task can number them.
        position = F.row_number().over(Window.partitionBy("report").orderBy(*order))
        return lines.withColumn("report", F.lit(report)).select("report", position.alias("position"), "line")

    types = airline_top_aircraft_lines(airline_top_aircraft(flights, airlines, aircrafts, country, k))
    models = top_models_lines(top_models_by_flights(flights, aircrafts, manufacturer, models_k), manufacturer.title())
    return numbered("airlines", types, F.col("name")).unionAll(numbered("models", models, *model_order()))


def csv_dataset_reports_job(
    spark: SparkSession,
    data_dir: str,
    country: str = DEFAULT_COUNTRY,
    k: int = 5,
    manufacturer: str = DEFAULT_MANUFACTURER,
    models_k: int = 3,
    **layout,
) -> DataFrame:
    """Both rankings over CSV files {prefix}_flights_{size}.csv,
    {prefix}_airlines.csv and {prefix}_aircrafts.csv of one folder."""
    src = TableSource(spark, data_dir, **{"fmt": "csv", "options": EXACT_CSV, **layout})
    return dataset_reports(
        src.table("flights", "carrier_code", "tail_number"),
        src.table("airlines", "carrier_code", "name", "country"),
        src.table("aircrafts", "tailnum", "manufacturer", "model"),
        country,
        k,
        manufacturer,
        models_k,
    )
