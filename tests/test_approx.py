import duckdb
import pytest

from fleetscope.plans import approx
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_distinct_tails_within_bound(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r[0]: r[1] for r in approx.approx_distinct_tails_per_carrier_job(spark, d).collect()}
    _, exact = duckdb_rows(
        "SELECT carrier_code, count(DISTINCT tail_number) FROM flights "
        "WHERE carrier_code IS NOT NULL GROUP BY 1", d)
    assert set(got) == {r[0] for r in exact}
    for code, n in exact:
        assert abs(got[code] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_distinct_routes_within_bound(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r[0]: r[1] for r in approx.approx_distinct_routes_per_carrier_job(spark, d).collect()}
    _, exact = duckdb_rows(
        "SELECT carrier_code, count(DISTINCT (origin, destination)) FROM flights "
        "WHERE carrier_code IS NOT NULL GROUP BY 1", d)
    assert set(got) == {r[0] for r in exact}
    for code, n in exact:
        assert abs(got[code] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_delay_quantiles_rank_bound(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r[0]: r for r in approx.approx_arrival_delay_quantiles_job(spark, d).collect()}
    _, delays = duckdb_rows(
        """SELECT carrier_code, list((epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / 60000000.0)
           FROM (SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1)
           WHERE carrier_code IS NOT NULL AND actual_arrival IS NOT NULL GROUP BY 1""", d)
    assert set(got) == {r[0] for r in delays}
    for code, values in delays:
        row = got[code]
        n = len(values)
        assert row.n_arrived == n
        for p, q in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            assert any(abs(q - v) < 1e-9 for v in values)
            assert sum(v <= q + 1e-9 for v in values) >= (p - 0.01) * n
            assert sum(v < q - 1e-9 for v in values) <= (p + 0.01) * n


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_busiest_tails_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r[0]: r[1] for r in approx.approx_busiest_tails_job(spark, d).collect()}
    _, counts = duckdb_rows(
        "SELECT tail_number, count(*) FROM flights WHERE tail_number IS NOT NULL GROUP BY 1", d)
    total = sum(c for _, c in counts)
    true = dict(counts)
    for tail, c in counts:
        if c >= 0.01 * total:
            assert tail in got
    for tail, est in got.items():
        assert true[tail] >= 0.009 * total
        assert abs(est - true[tail]) <= 0.001 * total
