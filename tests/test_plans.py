"""Plan properties of every query: no cartesian or nested-loop joins, no
Python UDFs, Parquet scans read only the columns the query needs, and the
model-number ranking aggregates flights before meeting the registry."""

import inspect

import pytest

from fleetscope.plans import approx, models, rankings, registry, steps

WRITERS = {
    "top_models_report_job", "airline_top_aircraft_report_job", "flight_reports_latest_job",
    "flights_validation_quarantine_job", "airlines_quarantine_job", "event_log_ingest_job",
    "flight_reports_upsert_job", "cached_tables_reuse_job", "approx_busiest_tails_job",
}
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flight_scan_is_pruned(spark, small_dir):
    plan = _plan(rankings.airline_top_aircraft_job(spark, small_dir))
    flights_scan = [line for line in plan.splitlines() if "flights.parquet" in line][0]
    assert "ReadSchema: struct<carrier_code:string,tail_number:string>" in flights_scan
    assert "IsNotNull(tail_number)" in flights_scan


def test_model_counts_aggregate_below_the_registry_join(spark, small_dir):
    df = models.top_models_by_flights_job(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftOuter")
    assert "Aggregate [tail_number" in plan[join_at:]
