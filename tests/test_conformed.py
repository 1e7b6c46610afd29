"""The clean flight table, against SQL and by hand."""

import pytest

from fleetscope.plans import conformed
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(conformed.flights_conformed_job(spark, d), conformed.FLIGHTS_CONFORMED_SQL, d)


def test_lookups_never_multiply_flights(spark, odd_dir):
    flights = spark.sql("""
        SELECT id AS flight_id, TIMESTAMP '2024-01-01' AS reported_at, DATE '2024-01-01' AS flight_date,
          IF(id = 0, ' aß\t', IF(id = 1, '  ', NULL)) AS carrier_code, 'n1 ' AS tail_number, 'x' AS origin,
          'Y' AS destination, ' LANDED' AS status, TIMESTAMP '2024-01-01' AS scheduled_departure,
          TIMESTAMP '2024-01-01 00:01:30' AS actual_departure, TIMESTAMP '2024-01-01' AS scheduled_arrival,
          CAST(NULL AS TIMESTAMP) AS actual_arrival
        FROM range(3)""")
    airlines = spark.createDataFrame([("ASS", " b"), ("Aß", "a"), ("ass", "a"), ("ass", None), ("", "none"), (None, "null")], "carrier_code string, name string")
    aircrafts = spark.createDataFrame([("N1", "BOEING", "737-7H4"), ("n1", "X", None), (" N1", "CESSNA", "-")], "tailnum string, manufacturer string, model string")
    rows = {r.flight_id: r for r in conformed.flights_conformed(flights, airlines, aircrafts).collect()}
    assert len(rows) == 3
    assert (rows[0].carrier_code, rows[0].airline_names, rows[0].aircraft) == ("ASS", [" b", "a"], ["BOEING 737", "CESSNA "])
    assert all((rows[i].carrier_code, rows[i].airline_names) == (None, []) for i in (1, 2))
    assert (rows[0].status, rows[0].departure_delay_min, rows[0].arrival_delay_min) == ("landed", 1.5, None)


def test_a_placeholder_tail_is_split_over_tasks(spark):
    """With lookups too large to broadcast, a tail with a third of all flights
    does not end up in one task."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        flights = spark.sql("""
            SELECT id AS flight_id, TIMESTAMP '2024-01-01' AS reported_at, DATE '2024-01-01' AS flight_date,
              CAST(id % 50 AS STRING) AS carrier_code, IF(id % 3 = 0, '000000', CAST(id AS STRING)) AS tail_number,
              sha1(CAST(id AS STRING)) AS origin, 'y' AS destination, 'landed' AS status,
              TIMESTAMP '2024-01-01' AS scheduled_departure, TIMESTAMP '2024-01-01' AS actual_departure,
              TIMESTAMP '2024-01-01' AS scheduled_arrival, TIMESTAMP '2024-01-01' AS actual_arrival
            FROM range(0, 60000, 1, 8)""")
        airlines = spark.createDataFrame([("1", "a")], "carrier_code string, name string")
        aircrafts = spark.sql("SELECT CAST(id AS STRING) AS tailnum, 'B' AS manufacturer, '737' AS model FROM range(999)")
        result = conformed.flights_conformed(flights, airlines, aircrafts)
        assert len(result.collect()) == 60000
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
