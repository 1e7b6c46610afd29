"""Run a query while recording the engine's stage metrics over exactly that
run.

The run's Spark jobs are tagged with a job group of their own.  When the
session writes an uncompressed event log, the run's stages are found from
its job-start events and their task metrics are summarised with the same
stage report as any other event log.  Without an event log, Spark's status
tracker still gives per-stage task, completion and failure counts.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.plans.rankings import airline_top_aircraft_job
from fleetscope.plans.runmetrics import METRIC_SUMS, stage_metrics
from fleetscope.session import run_folder
from fleetscope.sources.eventlog import JOB_START, event_table, read_event_log_files, task_table, with_fields

MEASURE_COLUMNS = (
    "run_id string, stage_id bigint, n_tasks bigint, n_failed_tasks bigint, "
    + ", ".join(f"{c} bigint" for c in METRIC_SUMS)
    + ", peak_memory_bytes bigint, wall_ms bigint, source string"
)
_WAIT_SECONDS = 600


def _event_log_glob(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf()
    if conf.get("spark.eventLog.enabled", "false").lower() != "true":
        return None
    if conf.get("spark.eventLog.compress", "false").lower() == "true":
        return None
    folder = conf.get("spark.eventLog.dir", None)
    if not folder:
        return None
    app = spark.sparkContext.applicationId
    # A single log file, or the numbered files of a rolling event log.
    return f"{folder.rstrip('/')}/{{{app}*,eventlog_v2_{app}/events_*}}"


def _run_stages_from_log(spark: SparkSession, log: str, group: str, jobs: list[int]) -> DataFrame:
    """Stage ids of ``group``'s jobs from the event log, once every job's
    start event has been written; an error if they do not appear in time."""
    deadline = time.time() + _WAIT_SECONDS
    while True:
        events = event_table(read_event_log_files(spark, log)).where(F.col("event") == JOB_START)
        starts = with_fields(events).select(
            "job_id",
            F.col("e.`Stage IDs`").alias("stage_ids"),
            F.col("e.Properties").getItem("spark.jobGroup.id").alias("group"),
        ).where(F.col("group") == F.lit(group))
        seen = {r.job_id for r in starts.select("job_id").collect()}
        if set(jobs) <= seen:
            return starts.select(F.explode("stage_ids").alias("stage_id")).distinct()
        if time.time() > deadline:
            raise TimeoutError(f"the event log lacks jobs of the measured run after {_WAIT_SECONDS} s")
        time.sleep(0.5)


def _from_event_log(spark: SparkSession, log: str, group: str, jobs: list[int], run_id: str) -> DataFrame | None:
    stages = _run_stages_from_log(spark, log, group, jobs)
    # Task-end events of the last stage are written before its job ends;
    # wait until the log holds as many task ends as the tracker counted.
    tracker = spark.sparkContext.statusTracker()
    expected = 0
    for job in jobs:
        info = tracker.getJobInfo(job)
        for stage in info.stageIds if info else []:
            s = tracker.getStageInfo(stage)
            if s is not None:
                expected += s.numCompletedTasks + s.numFailedTasks
    deadline = time.time() + _WAIT_SECONDS
    while True:
        tasks = task_table(event_table(read_event_log_files(spark, log))).join(
            F.broadcast(stages), "stage_id"
        ).withColumn("app_id", F.lit(run_id))
        if tasks.count() >= expected:
            break
        if time.time() > deadline:
            raise TimeoutError(f"the event log lacks tasks of the measured run after {_WAIT_SECONDS} s")
        time.sleep(0.5)
    failed = {"n_failed_tasks": F.count(F.when(F.col("failed"), F.lit(1)))}
    return stage_metrics(tasks, failed).withColumn("source", F.lit("event_log"))


def _from_status_tracker(spark: SparkSession, jobs: list[int], run_id: str) -> DataFrame:
    tracker = spark.sparkContext.statusTracker()
    rows = []
    for job in jobs:
        info = tracker.getJobInfo(job)
        for stage in info.stageIds if info else []:
            s = tracker.getStageInfo(stage)
            if s is not None:
                rows.append((run_id, int(stage), int(s.numTasks), int(s.numFailedTasks)))
    schema = "run_id string, stage_id bigint, n_tasks bigint, n_failed_tasks bigint"
    per_stage = spark.createDataFrame(rows, schema)
    total = per_stage.groupBy("run_id").agg(
        F.sum("n_tasks").cast("long").alias("n_tasks"),
        F.sum("n_failed_tasks").cast("long").alias("n_failed_tasks"),
    ).withColumn("stage_id", F.lit(None).cast("long"))
    return per_stage.unionByName(total).withColumn("source", F.lit("status_tracker"))


def measure(spark: SparkSession, run: Callable[[], None], label: str) -> DataFrame:
    """Call ``run`` under a job group of its own and report its stages.

    One row per stage of the run and one total row (stage_id NULL), with
    task counts, failed tasks, task-metric sums and peak memory (metrics are
    NULL without an event log) and the run's wall time.
    """
    sc = spark.sparkContext
    run_id = f"{label}-{uuid.uuid4().hex[:12]}"
    sc.setJobGroup(run_id, label)
    start = time.time()
    try:
        run()
    finally:
        wall_ms = int((time.time() - start) * 1000)
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc.setLocalProperty("spark.job.description", None)
    jobs = sorted(sc.statusTracker().getJobIdsForGroup(run_id))
    log = _event_log_glob(spark)
    report = _from_event_log(spark, log, run_id, jobs, run_id) if log else None
    if report is None:
        report = _from_status_tracker(spark, jobs, run_id)
    report = report.withColumn("run_id", F.lit(run_id)).withColumn("wall_ms", F.lit(wall_ms))
    schema = T.StructType.fromDDL(MEASURE_COLUMNS)
    return report.select(
        *[
            (F.col(f.name) if f.name in report.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def measured_airline_top_aircraft_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the airline ranking to a new run folder while measuring it; return
    the stage report of that run with the ranking's row count and folder."""
    folder = run_folder(spark, "measured_airline_top_aircraft")

    def run() -> None:
        airline_top_aircraft_job(spark, data_dir).write.mode("errorifexists").parquet(f"{folder}/ranking")

    report = measure(spark, run, "airline_top_aircraft")
    ranking_rows = spark.read.parquet(f"{folder}/ranking").count()
    return report.withColumn("result_rows", F.lit(ranking_rows).cast("long")).withColumn(
        "result_path", F.lit(f"{folder}/ranking")
    )
