import pytest
from fleetscope.sources.tables import SchemaMismatchError, TableSource


def test_checked_load_rejects_missing_and_mistyped(spark, scratch):
    df = spark.createDataFrame([(1, "x")], "flight_id int, carrier_code string")
    df.write.parquet(f"{scratch}/flights.parquet")
    with pytest.raises(SchemaMismatchError) as err:
        TableSource(spark, scratch).full("flights")
    message = str(err.value)
    assert "flights.tail_number is missing" in message


def test_checked_load_trims_header_and_types(spark, scratch):
    df = spark.createDataFrame([(1, "x")], "flight_id bigint, carrier_code string")
    df.toDF(" flight_id\t", "carrier_code ").write.parquet(f"{scratch}/t.parquet")
    got = TableSource(spark, scratch).table("t", "flight_id", "carrier_code")
    assert got.columns == ["flight_id", "carrier_code"]
    bad = spark.createDataFrame([("1",)], "flight_id string")
    bad.write.parquet(f"{scratch}/flights.parquet")
    with pytest.raises(SchemaMismatchError, match="flights.flight_id is string, expected bigint"):
        TableSource(spark, scratch).table("flights", "flight_id")


def test_checked_load_names_each_missing_and_mistyped_column(spark, scratch, small_dir):
    flights = TableSource(spark, small_dir).read("flights").drop("remarks")
    text = flights.withColumn("flight_id", flights["flight_id"].cast("string"))
    text.limit(5).write.parquet(f"{scratch}/flights.parquet")
    with pytest.raises(SchemaMismatchError) as error:
        TableSource(spark, scratch).full("flights")
    assert "flights.flight_id is string, expected bigint" in str(error.value)
    assert "flights.remarks is missing" in str(error.value)
