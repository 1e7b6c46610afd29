"""Streaming jobs run once over a folder of tables: each reads its table as
a stream (all files available now), writes its output and progress under a
new run folder on shared storage, and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetscope.plans.quality import quarantined_rows
from fleetscope.session import run_folder
from fleetscope.sources.published import PublishedResult
from fleetscope.sources.tables import TableSource
from fleetscope.streaming.eventlog import listener_event_stream, stage_metrics_stream
from fleetscope.streaming.flights import (
    airline_ranking_stream,
    flight_report_stream,
    hourly_departures_stream,
    latest_reports_stream,
    quarantine_stream,
    top_models_stream,
)

RANKING_SCHEMA = "name string, aircraft array<string>"
TOP_MODELS_SCHEMA = "model string, n_flights bigint"
STAGE_REPORT_SCHEMA = (
    "app_id string, stage_id bigint, n_tasks bigint, run_ms bigint, cpu_ns bigint, gc_ms bigint, "
    "records_read bigint, bytes_read bigint, shuffle_records_read bigint, "
    "shuffle_bytes_written bigint, disk_spill_bytes bigint, peak_memory_bytes bigint"
)


def table_files(data_dir: str, table: str) -> str:
    """Glob naming exactly the Parquet files of ``table`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{{{table}.parquet}}"


def _latest_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    latest = PublishedResult(spark, folder).latest()
    return latest if latest is not None else spark.createDataFrame([], schema)


def stream_airline_top_aircraft_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the airline ranking of one country current while flight reports stream in."""
    run = run_folder(spark, "stream_airline_top_aircraft")
    src = TableSource(spark, data_dir)
    query = airline_ranking_stream(
        flight_report_stream(spark, table_files(data_dir, "flights")),
        src.table("airlines", "carrier_code", "name", "country"),
        src.table("aircrafts", "tailnum", "manufacturer", "model"),
        f"{run}/ranking",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return _latest_or_empty(spark, f"{run}/ranking", RANKING_SCHEMA)


def stream_top_models_by_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the top three Cessna model numbers by flights current as reports stream in."""
    run = run_folder(spark, "stream_top_models_by_flights")
    src = TableSource(spark, data_dir)
    query = top_models_stream(
        flight_report_stream(spark, table_files(data_dir, "flights")),
        src.table("aircrafts", "tailnum", "manufacturer", "model"),
        f"{run}/top_models",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return _latest_or_empty(spark, f"{run}/top_models", TOP_MODELS_SCHEMA)


def stream_flight_reports_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed flight reports into the flight-state table keyed by flight_id."""
    from fleetscope.plans.quality import flight_state_table

    run = run_folder(spark, "stream_flight_reports_latest")
    query = latest_reports_stream(
        flight_report_stream(spark, table_files(data_dir, "flights")),
        f"{run}/state",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return flight_state_table(spark, f"{run}/state").current()


def stream_flights_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split streamed flight reports into clean and quarantined rows with reasons."""
    run = run_folder(spark, "stream_flights_quarantine")
    src = TableSource(spark, data_dir)
    query = quarantine_stream(
        flight_report_stream(spark, table_files(data_dir, "flights")),
        src.table("airlines", "carrier_code"),
        src.table("aircrafts", "tailnum"),
        src.table("airports", "airport_code"),
        f"{run}/validated",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return quarantined_rows(spark, f"{run}/validated").select("flight_id", "reported_at", "reasons")


def stream_hourly_departures_windowed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per carrier in hourly windows of scheduled departure, closing late windows."""
    run = run_folder(spark, "stream_hourly_departures_windowed")
    query = hourly_departures_stream(
        flight_report_stream(spark, table_files(data_dir, "flights")),
        f"{run}/windows",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    schema = T.StructType.fromDDL(
        "window_start timestamp, window_end timestamp, carrier_code string, "
        "n_reports bigint, n_departed bigint"
    )
    return spark.read.schema(schema).parquet(f"{run}/windows")


def stream_stage_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep per-application, per-stage task metrics current while event-log lines stream in."""
    run = run_folder(spark, "stream_stage_metrics")
    query = stage_metrics_stream(
        listener_event_stream(spark, table_files(data_dir, "listener_events")),
        f"{run}/report",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return _latest_or_empty(spark, f"{run}/report", STAGE_REPORT_SCHEMA)
