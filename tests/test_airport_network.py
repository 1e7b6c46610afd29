"""Airport importance against an exact solution, and local hours against SQL."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.plans import airport_network
from tests.oracle import assert_matches_sql, duckdb_rows

_ROUTES = """
SELECT origin, destination, count(*) FROM (
  SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
) WHERE actual_departure IS NOT NULL GROUP BY 1, 2"""


def exact(routes):
    airports = sorted({a for r in routes for a in r[:2]})
    at = {a: i for i, a in enumerate(airports)}
    flights = np.zeros((len(airports),) * 2)
    for origin, destination, n in routes:
        flights[at[origin], at[destination]] += n
    out = flights.sum(axis=1, keepdims=True)
    passed = np.where(out > 0, flights / np.maximum(out, 1), 1 / len(airports))
    r = np.linalg.solve(np.eye(len(airports)) - 0.85 * passed.T, np.full(len(airports), 0.15 / len(airports)))
    return dict(zip(airports, r))


def check(rows, routes):
    expected = exact(routes)
    assert {r.airport_code for r in rows} == set(expected)
    for r in rows:
        assert r.importance == pytest.approx(expected[r.airport_code], rel=1e-4)
        assert r.n_outbound == sum(n for a, _, n in routes if a == r.airport_code)
        assert r.n_inbound == sum(n for _, b, n in routes if b == r.airport_code)
    assert sum(r.importance for r in rows) == pytest.approx(1)


def test_importance_is_the_exact_solution(spark, medium_dir):
    rows = airport_network.airport_network_importance_job(spark, medium_dir).collect()
    check(rows, duckdb_rows(_ROUTES, medium_dir)[1])


def flown(spark, routes):
    table = spark.createDataFrame(routes, "origin string, destination string, n int")
    return table.select("*", F.explode(F.sequence(F.lit(1), "n"))).select(
        F.monotonically_increasing_id().alias("flight_id"), "origin", "destination",
        *[F.lit("2024-01-01").cast("timestamp").alias(c) for c in ("reported_at", "actual_departure")],
    )


def test_importance_of_an_odd_network(spark):
    # Two airports that only serve each other, a loop, and an end without departures.
    routes = [("A", "B", 3), ("B", "A", 1), ("C", "C", 2), ("C", "D", 1), ("A", "D", 1)]
    flights = flown(spark, routes)
    check(airport_network.airport_network_importance(flights).collect(), routes)
    assert airport_network.airport_network_importance(flights.where("false")).collect() == []


def test_a_well_connected_network_settles_in_few_rounds(spark, monkeypatch):
    # Hubs and spokes, and an airport without departures.
    size = range(12)
    routes = [(f"A{a}", f"A{b}", 1 + 24 // (1 + a + b)) for a in size for b in size if a != b]
    routes.append(("A0", "END", 2))
    rounds = []
    store = airport_network.stored
    monkeypatch.setattr(airport_network, "stored", lambda df, name: rounds.append(name) or store(df, name))
    check(airport_network.airport_network_importance(flown(spark, routes)).collect(), routes)
    assert rounds.count("airport_weights") <= 6


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_local_hours_match_sql_in_any_session_zone(spark, request, folder, zone):
    d = request.getfixturevalue(folder)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = airport_network.airport_hourly_congestion_job(spark, d)
        assert_matches_sql(df, airport_network.AIRPORT_HOURLY_CONGESTION_SQL, d)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_unknown_zones_have_no_hour(spark):
    zones = {"A": "Asia/Kathmandu", "B": "america/denver", "C": "\\N", "D": None, "E": "ROC", "F": "+02:00"}
    table = spark.createDataFrame(list(zones.items()), "airport_code string, time_zone string")
    flights = spark.createDataFrame([(i, a) for i, a in enumerate([*zones, "G"])], "flight_id long, origin string").select(
        "*", *[F.timestamp_micros(F.lit(1720000000000000)).alias(c) for c in ("reported_at", "scheduled_departure", "actual_departure")]
    )
    rows = airport_network.airport_hourly_congestion(flights, table).collect()
    # 1720000000 is 09:46:40 UTC.
    assert {r.origin: r.local_hour for r in rows} == {"A": 15, "B": None, "C": None, "D": None, "E": 17, "F": None, "G": None}
