"""CSV inputs: padded header names, text values kept as they are, and the
same answers as the Parquet tables."""

from pyspark.sql import functions as F

from fleetscope.plans import models, rankings
from fleetscope.sources.tables import TableSource
from tests.oracle import assert_matches_sql


def _export_csv(spark, src_dir, out_dir, table):
    df = TableSource(spark, src_dir).read(table)
    padded = df.select([F.col(c).alias(f"\t{c} ") for c in df.columns])
    (
        padded.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{out_dir}/{table}.csv")
    )


def test_rankings_from_padded_csv(spark, odd_dir, scratch):
    for table in ("flights", "airlines", "aircrafts"):
        _export_csv(spark, odd_dir, scratch, table)
    csv = TableSource(spark, scratch, fmt="csv")
    ranking = rankings.airline_top_aircraft(
        csv.table("flights", "carrier_code", "tail_number"),
        csv.table("airlines", "carrier_code", "name", "country"),
        csv.table("aircrafts", "tailnum", "manufacturer", "model"),
    )
    assert_matches_sql(ranking, rankings.AIRLINE_TOP_AIRCRAFT_SQL, odd_dir)
    top = models.top_models_by_flights(
        csv.table("flights", "tail_number"), csv.table("aircrafts", "tailnum", "manufacturer", "model")
    )
    assert_matches_sql(top, models.TOP_MODELS_BY_FLIGHTS_SQL, odd_dir)


def test_csv_values_keep_padding_and_types_cast(spark, scratch):
    path = f"{scratch}/airlines.csv"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        # made-up rows: a padded name, a missing code, CRLF line ends
        fh.write(" carrier_code ,name\t,country\r\n")
        fh.write("SK, Nordic Air,Sweden\r\n")
        fh.write(",Codeless Air,Codeless Air\r\n")
    rows = TableSource(spark, scratch, fmt="csv").table("airlines", "carrier_code", "name", "country").collect()
    assert rows[0].name == " Nordic Air"
    assert rows[0].country == "Sweden"
    assert rows[1].carrier_code is None


def test_size_tiers_pick_the_tier_file(spark, scratch):
    # made-up tables: two flight tiers next to an untiered airline list
    spark.createDataFrame([(1, "A1")], "flight_id bigint, carrier_code string").write.parquet(
        f"{scratch}/flights_small.parquet"
    )
    spark.createDataFrame([(2, "B1"), (3, "C1")], "flight_id bigint, carrier_code string").write.parquet(
        f"{scratch}/flights_large.parquet"
    )
    spark.createDataFrame([("A1", "Aster Air", "United States")], "carrier_code string, name string, country string").write.parquet(
        f"{scratch}/airlines.parquet"
    )
    small = TableSource(spark, scratch, tiers={"flights": "small"})
    large = TableSource(spark, scratch, tiers={"flights": "large"})
    assert small.table("flights", "flight_id").count() == 1
    assert large.table("flights", "flight_id").count() == 2
    assert large.table("airlines", "carrier_code", "name").count() == 1
