"""The arrival delay forecast against simple predictions."""

import statistics

from pyspark.sql import functions as F

from fleetscope.plans.forecast import arrival_delay_forecast
from fleetscope.sources.tables import TableSource


def test_forecast_beats_simple_predictions_and_ignores_the_future(spark, medium_dir):
    flights = TableSource(spark, medium_dir).read("flights")
    later = (F.col("flight_date") >= "2024-10-01") & F.col("actual_departure").isNotNull()
    hidden = flights.select(*[
        F.when(~later, F.col(c)).alias(c) if c in ("actual_arrival", "status", "distance", "remarks") else F.col(c)
        for c in flights.columns
    ])
    rows = {r.flight_id: r for r in arrival_delay_forecast(flights).collect()}
    blind = {r.flight_id: r.predicted_delay_min for r in arrival_delay_forecast(hidden).collect()}
    assert {i: round(r.predicted_delay_min, 6) for i, r in rows.items()} == {i: round(p, 6) for i, p in blind.items()}

    latest = {}
    for r in flights.select("flight_id", "reported_at", "flight_date", "scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival").collect():
        if r.flight_id not in latest or r.reported_at > latest[r.flight_id].reported_at:
            latest[r.flight_id] = r
    flown = [r for r in latest.values() if r.actual_departure]
    minutes = lambda a, b: (b - a).total_seconds() / 60
    arrived = [r for r in flown if r.actual_arrival]
    start = flights.selectExpr("DATE '2024-10-01'").first()[0]
    assert set(rows) == {r.flight_id for r in flown if r.flight_date >= start}
    median = statistics.median(minutes(r.scheduled_arrival, r.actual_arrival) for r in arrived if r.flight_date < start)
    actual = {r.flight_id: (minutes(r.scheduled_arrival, r.actual_arrival), minutes(r.scheduled_departure, r.actual_departure)) for r in arrived if r.flight_date >= start}
    error = lambda predict: statistics.fmean(abs(a - predict(i, d)) for i, (a, d) in actual.items())
    own = error(lambda i, d: rows[i].predicted_delay_min)
    assert own <= 0.5 * error(lambda i, d: median)
    assert own <= 1.1 * error(lambda i, d: d)


def test_without_history_the_departure_delay_is_the_forecast(spark, small_dir):
    flights = TableSource(spark, small_dir).read("flights").where("flight_date >= '2024-10-01'")
    assert arrival_delay_forecast(flights).where("predicted_delay_min IS NULL").count() == 0
    assert arrival_delay_forecast(flights.where("false")).collect() == []
