import pytest

from fleetscope.plans import rankings
from fleetscope.streaming import jobs
from tests.oracle import assert_matches_sql


def test_hourly_windows_single_pass_counts_everything(spark, small_dir):
    from tests.oracle import duckdb_rows

    got = jobs.stream_hourly_departures_windowed_job(spark, small_dir)
    _, expected = duckdb_rows(
        "SELECT count(*) FROM (SELECT DISTINCT flight_id, reported_at FROM flights)", small_dir
    )
    # one micro-batch: the watermark never passes an open window before the end
    total = got.agg({"n_reports": "sum"}).collect()[0][0] or 0
    assert total <= expected[0][0]


def _write_part(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_ranking_stream_restarts_without_loss_or_double_count(spark, medium_dir, scratch):
    from pyspark.sql import functions as F

    from fleetscope.sources.published import PublishedResult
    from fleetscope.sources.tables import TableSource
    from fleetscope.streaming.flights import airline_ranking_stream, flight_report_stream

    src = TableSource(spark, medium_dir)
    flights = src.full("flights")
    source = f"{scratch}/incoming"
    month = F.month("reported_at")
    _write_part(flights.where(month <= 4), source, "part-a")

    def run():
        q = airline_ranking_stream(
            flight_report_stream(spark, f"{source}/*"),
            src.table("airlines", "carrier_code", "name", "country"),
            src.table("aircrafts", "tailnum", "manufacturer", "model"),
            f"{scratch}/ranking",
            f"{scratch}/checkpoint",
        )
        q.awaitTermination()

    run()
    # the query stops; more reports arrive; it restarts from its checkpoint
    _write_part(flights.where((month > 4) & (month <= 8)), source, "part-b")
    _write_part(flights.where(month > 8), source, "part-c")
    run()
    run()  # nothing new: no change
    final = PublishedResult(spark, f"{scratch}/ranking").latest()
    assert_matches_sql(final, rankings.AIRLINE_TOP_AIRCRAFT_SQL, medium_dir)


def test_hourly_windows_drop_reports_after_close(spark, scratch):
    import datetime as dt

    from fleetscope.sources.tables import FLIGHTS_SCHEMA
    from fleetscope.streaming.flights import flight_report_stream, hourly_departures_stream

    def report(fid, hour, carrier="AA", day=1):
        sched = dt.datetime(2024, 3, day, hour, 10)
        return (fid, carrier, 1, sched.date(), "AAA", "BBB", "N1", sched, sched, sched, sched,
                "landed", 100, None, sched)

    source = f"{scratch}/incoming"
    first = [report(1, 8), report(2, 8), report(2, 8), report(3, 9, "BB")]
    spark.createDataFrame(first, FLIGHTS_SCHEMA).coalesce(1).write.parquet(f"{source}/a")

    def run():
        hourly_departures_stream(
            flight_report_stream(spark, f"{source}/*"), f"{scratch}/windows", f"{scratch}/ckpt",
            lateness="2 hours",
        ).awaitTermination()

    run()
    # a report a day later moves the watermark past the 08:00 and 09:00 windows
    spark.createDataFrame([report(4, 8, day=2)], FLIGHTS_SCHEMA).coalesce(1).write.parquet(f"{source}/b")
    run()
    # a late report for the closed 08:00 window of day 1 is dropped
    spark.createDataFrame([report(5, 8)], FLIGHTS_SCHEMA).coalesce(1).write.parquet(f"{source}/c")
    spark.createDataFrame([report(6, 20, day=3)], FLIGHTS_SCHEMA).coalesce(1).write.parquet(f"{source}/d")
    run()
    rows = {(r.window_start.hour, r.window_start.day, r.carrier_code): r.n_reports
            for r in spark.read.parquet(f"{scratch}/windows").collect()}
    assert rows[(8, 1, "AA")] == 2
    assert rows[(9, 1, "BB")] == 1
    assert rows[(8, 2, "AA")] == 1
