import pytest

from fleetscope.plans import traffic
from tests.oracle import assert_matches_sql

NAMES = [
    "route_delay_summary", "daily_flight_volume", "flights_per_carrier", "flights_per_tail",
    "airline_fleet_profile", "manufacturer_share_by_country", "engine_type_flight_share",
    "fleet_age_by_carrier", "airline_on_time_summary", "monthly_flights_per_carrier",
    "airport_departures_daily", "tail_daily_utilization", "cancellation_rate_by_model_family",
    "tail_rotation_breaks", "country_flight_volume", "busiest_routes", "late_report_share",
    "carrier_delay_ranking", "route_distance_conflicts", "model_family_delay", "tail_turnaround_by_airport", "delay_propagation_by_airport", "schedule_padding_by_route",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    d = request.getfixturevalue(folder)
    job = getattr(traffic, f"{name}_job")
    sql = getattr(traffic, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, d), sql, d)


def test_rotation_breaks_within_and_across_days(spark, scratch):
    """Made-up legs of one tail, several on the same day, with a NULL
    airport, and some after days without a leg."""
    import datetime as dt

    from fleetscope.plans.traffic import tail_rotation_breaks
    from fleetscope.sources.tables import FLIGHTS_SCHEMA

    def leg(fid, minute, origin, dest):
        t = dt.datetime(2024, 5, 1, 10, 0) + dt.timedelta(minutes=minute)
        return (fid, "AA", 1, t.date(), origin, dest, "N1", t, t, t, t, "landed", 100, None, t)

    rows = [leg(1, 0, "AAA", "BBB"), leg(2, 10, "BBB", "CCC"), leg(3, 20, "XXX", None),
            leg(4, 50, "CCC", "DDD"), leg(5, 70, "EEE", "FFF"), leg(6, 75, "FFF", "AAA"),
            leg(7, 5000, "BBB", "CCC"), leg(8, 9000, "CCC", "DDD")]
    df = spark.createDataFrame(rows, FLIGHTS_SCHEMA)
    got = sorted((r.flight_id, r.next_flight_id) for r in tail_rotation_breaks(df).collect())
    assert got == [(2, 3), (3, 4), (4, 5), (6, 7)]
