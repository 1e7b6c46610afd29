"""Operator periods and flights outside the registry, against SQL and by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope.operators.sequence import equal_runs
from fleetscope.plans import aircraft_history
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", ["tail_operator_periods", "flights_after_deregistration"])
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    d = request.getfixturevalue(folder)
    job, sql = getattr(aircraft_history, f"{name}_job"), getattr(aircraft_history, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, d), sql, d)


@pytest.mark.parametrize("width", [1, 3, 100])
def test_runs_do_not_depend_on_buckets(spark, width):
    text = "AABAAAACCBBBBBBBBBBAABABC"
    rows = spark.createDataFrame([("x", v, i) for i, v in enumerate(text)] + [("y", "A", 1)], "g string, v string, t int")
    runs = equal_runs(rows, "g", "v", ["t"], F.floor(F.col("t") / width)).collect()
    got = sorted((r.first.t, r.last.t, r.v) for r in runs if r.g == "x")
    starts = [i for i in range(len(text)) if i == 0 or text[i] != text[i - 1]]
    assert got == [(a, b - 1, text[a]) for a, b in zip(starts, [*starts[1:], len(text)])]
    assert [(r.v, r.n) for r in runs if r.g == "y"] == [("A", 1)]


def test_flights_outside_the_registry_by_hand(spark):
    day = lambda d: dt.date(2024, 1, d)
    periods = [
        ("A", day(1), day(5)), ("A", day(1), day(5)), ("A", day(3), day(8)), ("A", day(12), None),  # overlap and repeat
        ("B", day(20), None),  # registered only later
        ("D", day(9), day(9)),  # left on the day it came
    ]
    flights = [(i, t, day(d)) for i, (t, d) in enumerate([("A", 7), ("A", 8), ("A", 11), ("A", 12), ("B", 5), ("C", 5), ("D", 8), ("D", 9), (None, 5)])]
    flights = spark.createDataFrame(flights, "flight_id long, tail_number string, flight_date date")
    flights = flights.select("*", F.lit("X").alias("carrier_code"), *[
        F.col("flight_date").cast("timestamp").alias(c) for c in ("reported_at", "actual_departure")
    ])
    periods = spark.createDataFrame(periods, "tailnum string, registered_on date, deregistered_on date")
    got = aircraft_history.flights_after_deregistration(flights, periods).collect()
    assert {(r.flight_id, r.deregistered_on) for r in got} == {(1, day(8)), (2, day(8)), (7, day(9))}
