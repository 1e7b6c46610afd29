from fleetscope.plans import measured, registry


def test_measured_ranking_reports_its_stages(spark, small_dir):
    report = measured.measured_airline_top_aircraft_job(spark, small_dir)
    rows = report.collect()
    total = [r for r in rows if r.stage_id is None]
    stages = [r for r in rows if r.stage_id is not None]
    assert len(total) == 1 and stages
    assert total[0].n_tasks == sum(r.n_tasks for r in stages)
    assert total[0].result_rows > 0
    assert total[0].wall_ms >= 0


def test_measured_run_sees_only_its_own_jobs(spark, small_dir):
    spark.range(1000).selectExpr("sum(id)").collect()
    report = measured.measure(spark, lambda: spark.range(10).count(), "tiny")
    total = [r for r in report.collect() if r.stage_id is None][0]
    assert 1 <= total.n_tasks <= 20


def test_cached_reuse_runs_all_queries(spark, medium_dir):
    rows = dict(registry.cached_tables_reuse_job(spark, medium_dir).collect())
    assert rows["registry_head_rows"] == 5
    assert rows["top_models_by_flights"] == 3
    assert rows["airline_top_aircraft"] > 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_measured_uses_event_log_metrics(spark, small_dir):
    report = measured.measured_airline_top_aircraft_job(spark, small_dir)
    total = [r for r in report.collect() if r.stage_id is None][0]
    assert total.source == "event_log"
    assert total.run_ms is not None and total.cpu_ns is not None
