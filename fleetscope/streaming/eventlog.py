"""Structured Streaming job keeping stage metrics current from event-log
lines as they arrive.

Task-end lines are de-duplicated by (app_id, line_no) across the whole
stream, so a line delivered again in a later micro-batch counts once.  That
state holds one key per task line (use the RocksDB state store provider for
long-running streams), or, with a de-duplication horizon, only the lines
within that span of finish time.  Per-stage sums are the streaming aggregation state,
and every trigger publishes them with one total row per application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.plans.runmetrics import DEFAULT_BEGIN_MS, DEFAULT_END_MS, METRIC_SUMS, REPORT_COLUMNS
from fleetscope.sources.eventlog import TASK_END, judge_lines, task_fields, with_fields
from fleetscope.sources.published import PublishedResult
from fleetscope.sources.tables import LISTENER_EVENTS_SCHEMA


def listener_event_stream(spark: SparkSession, source: str) -> DataFrame:
    """Event-log lines arriving as Parquet files under ``source``."""
    return spark.readStream.schema(LISTENER_EVENTS_SCHEMA).parquet(source)


def stage_metrics_stream(
    lines: DataFrame,
    out_folder: str,
    checkpoint: str,
    begin_ms: int = DEFAULT_BEGIN_MS,
    end_ms: int = DEFAULT_END_MS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish per-(app_id, stage_id) task metrics, plus per-app totals with a
    NULL stage_id, after every trigger.

    A repeated line is recognised however late it arrives, which keeps one
    state entry per task line; use the RocksDB state store for long streams.
    """
    tasks = (
        with_fields(judge_lines(lines).where(F.col("event") == TASK_END))
        .select("app_id", "line_no", *task_fields())
        .where((F.col("finish_ms") >= F.lit(begin_ms)) & (F.col("finish_ms") < F.lit(end_ms)))
    )
    tasks = tasks.dropDuplicates(["app_id", "line_no"])
    aggs = [F.count(F.lit(1)).alias("n_tasks")]
    aggs += [F.sum(c).alias(c) for c in METRIC_SUMS]
    aggs.append(F.max("peak_memory_bytes").alias("peak_memory_bytes"))
    per_stage = tasks.groupBy("app_id", "stage_id").agg(*aggs)
    published = PublishedResult(lines.sparkSession, out_folder)

    def publish(batch: DataFrame, epoch: int) -> None:
        totals = batch.groupBy("app_id").agg(
            F.sum("n_tasks").cast("long").alias("n_tasks"),
            *[F.sum(c).cast("long").alias(c) for c in METRIC_SUMS],
            F.max("peak_memory_bytes").alias("peak_memory_bytes"),
        ).withColumn("stage_id", F.lit(None).cast("long"))
        report = batch.select(*REPORT_COLUMNS).unionByName(totals.select(*REPORT_COLUMNS))
        published.publish(report, epoch)

    writer = per_stage.writeStream.outputMode("complete").foreachBatch(publish)
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
