"""Results do not depend on row order, input partitioning or shuffle width."""

from pyspark.sql import functions as F

from fleetscope.plans import models, rankings, traffic
from fleetscope.sources.tables import TableSource


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rankings_ignore_order_and_partitioning(spark, medium_dir):
    src = TableSource(spark, medium_dir)
    flights = src.table("flights", "carrier_code", "tail_number")
    airlines = src.table("airlines", "carrier_code", "name", "country")
    aircrafts = src.table("aircrafts", "tailnum", "manufacturer", "model")
    base = _rows(rankings.airline_top_aircraft(flights, airlines, aircrafts))
    shuffled = flights.repartition(7).orderBy(F.rand(seed=3))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = _rows(rankings.airline_top_aircraft(shuffled, airlines.repartition(2), aircrafts))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base


def test_pre_aggregated_model_counts_equal_plain_left_join(spark, odd_dir):
    src = TableSource(spark, odd_dir)
    flights = src.table("flights", "tail_number")
    aircrafts = src.table("aircrafts", "tailnum", "manufacturer", "model")
    got = _rows(models.model_number_flight_counts(flights, aircrafts).select("model", "n_flights_or_one"))
    cessna = aircrafts.where(F.col("manufacturer") == "CESSNA").withColumn(
        "model", F.regexp_extract("model", "[0-9]{3}", 0)
    )
    plain = cessna.join(flights, cessna.tailnum == flights.tail_number, "left").groupBy("model").count()
    assert got == _rows(plain)


def test_latest_state_is_order_independent(spark, small_dir):
    flights = TableSource(spark, small_dir).full("flights")
    base = _rows(traffic.airline_on_time_summary(flights))
    again = _rows(traffic.airline_on_time_summary(flights.repartition(5).orderBy(F.rand(seed=1))))
    assert again == base
