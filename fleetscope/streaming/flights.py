"""Structured Streaming jobs over flight reports.

Flight reports arrive as files; the airline list, registry and airport list
are static and joined by broadcast after a size check.  Aggregating streams
keep only their grouped counts as state (bounded by the number of groups,
not by the number of reports) and republish the complete derived result
after every trigger.  All progress lives in a checkpoint folder on shared
storage, so a restarted query neither loses nor double-counts reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.functions.aircraft import aircraft_label, model_number
from fleetscope.operators.ranking import ordered_labels, top_k_with_ties
from fleetscope.plans.models import DEFAULT_MANUFACTURER
from fleetscope.plans.quality import flag_flight_reports, flight_state_table
from fleetscope.plans.rankings import DEFAULT_COUNTRY, airline_rows, registry_types
from fleetscope.sources.published import PublishedResult
from fleetscope.sources.tables import FLIGHTS_SCHEMA

DEFAULT_LATENESS = "6 hours"


def flight_report_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Flight reports arriving as Parquet files under ``source`` (a folder or
    a glob), read with the declared flight schema."""
    reader = spark.readStream.schema(FLIGHTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(df_writer, checkpoint: str, trigger: dict) -> StreamingQuery:
    return df_writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def airline_ranking_stream(
    reports: DataFrame,
    airlines: DataFrame,
    aircrafts: DataFrame,
    out_folder: str,
    checkpoint: str,
    country: str = DEFAULT_COUNTRY,
    k: int = 5,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the airline ranking of ``country`` current: counts per (name,
    manufacturer, model_family) are streaming state; after every trigger the
    complete ranking (name, aircraft) is published to ``out_folder``."""
    dim = airline_rows(airlines, ["name"], country)
    types = registry_types(aircrafts)
    counts = (
        reports.select("carrier_code", "tail_number")
        .join(dim, "carrier_code")
        .join(types, F.col("tail_number") == F.col("tailnum"))
        .groupBy("name", "manufacturer", "model_family")
        .agg(F.count(F.lit(1)).alias("n_flights"))
    )
    published = PublishedResult(reports.sparkSession, out_folder)

    def publish(batch: DataFrame, epoch: int) -> None:
        ranked = top_k_with_ties(batch, ["name"], "n_flights", k)
        labelled = ranked.withColumn("label", aircraft_label("manufacturer", "model_family"))
        published.publish(ordered_labels(labelled, ["name"], "rank", "label", "aircraft"), epoch)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, trigger or {"availableNow": True})


def top_models_stream(
    reports: DataFrame,
    aircrafts: DataFrame,
    out_folder: str,
    checkpoint: str,
    manufacturer: str = DEFAULT_MANUFACTURER,
    k: int = 3,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the top ``k`` model numbers of ``manufacturer`` current.  The
    state is one flight count per registered tail of that manufacturer; each
    trigger publishes (model, n_flights) with unflown aircraft counting one."""
    reg = aircrafts.where(F.col("manufacturer") == F.lit(manufacturer)).select(
        "tailnum", model_number("model").alias("model")
    )
    tails = reg.select("tailnum").where(F.col("tailnum").isNotNull()).distinct()
    per_tail = (
        reports.select("tail_number")
        .join(
            tails,
            F.col("tail_number") == F.col("tailnum"),
            "left_semi",
        )
        .groupBy("tail_number")
        .agg(F.count(F.lit(1)).alias("n_tail_flights"))
    )
    published = PublishedResult(reports.sparkSession, out_folder)

    def publish(batch: DataFrame, epoch: int) -> None:
        weights = reg.join(batch, F.col("tailnum") == F.col("tail_number"), "left").select(
            "model", F.coalesce("n_tail_flights", F.lit(0)).alias("f")
        )
        top = (
            weights.groupBy("model")
            .agg(F.sum(F.when(F.col("f") == 0, F.lit(1)).otherwise(F.col("f"))).cast("long").alias("n_flights"))
            .orderBy(F.col("n_flights").desc(), F.col("model").asc_nulls_last())
            .limit(k)
        )
        published.publish(top, epoch)

    writer = per_tail.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, trigger or {"availableNow": True})


def latest_reports_stream(
    reports: DataFrame, table_folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert every micro-batch into the flight-state table at
    ``table_folder``, keyed by flight_id; the micro-batch id is the merge's
    batch id, so a replayed micro-batch changes nothing."""
    table = flight_state_table(reports.sparkSession, table_folder)

    def merge(batch: DataFrame, epoch: int) -> None:
        table.merge(batch, f"epoch-{epoch:012d}")

    writer = reports.writeStream.foreachBatch(merge)
    return _start(writer, checkpoint, trigger or {"availableNow": True})


def quarantine_stream(
    reports: DataFrame,
    airlines: DataFrame,
    aircrafts: DataFrame,
    airports: DataFrame,
    out_folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Check every arriving report and append it to ``out_folder`` under
    ``verdict=clean`` or, with its reasons, ``verdict=quarantine``.  The file
    sink commits each micro-batch exactly once."""
    flagged = flag_flight_reports(reports, airlines, aircrafts, airports)
    out = flagged.withColumn(
        "verdict", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    )
    writer = out.writeStream.format("parquet").partitionBy("verdict").option("path", out_folder)
    return _start(writer, checkpoint, trigger or {"availableNow": True})


def hourly_departures_stream(
    reports: DataFrame,
    out_folder: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count reports per carrier in hourly windows of scheduled departure.

    A window is closed and appended to ``out_folder`` once the watermark
    (latest scheduled departure seen minus ``lateness``) passes its end;
    reports for closed windows are dropped.  A flight that is reported again,
    also with corrections, is counted once while its window is open.
    """
    counts = (
        reports.withWatermark("scheduled_departure", lateness)
        .dropDuplicatesWithinWatermark(["flight_id"])
        .groupBy(F.window("scheduled_departure", "1 hour"), "carrier_code")
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.count("actual_departure").alias("n_departed"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "carrier_code",
            "n_reports",
            "n_departed",
        )
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out_folder)
    return _start(writer, checkpoint, trigger or {"availableNow": True})
