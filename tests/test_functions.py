import pytest
from pyspark.sql import functions as F

from fleetscope.functions.aircraft import aircraft_label, model_family, model_number
from fleetscope.functions.flight import clean_status, minutes_between, utc_date
from fleetscope.functions.reports import model_line, ranking_line

# model string -> (family, number)
MODEL_CASES = [
    ("737-7H4", "737", "737"),
    ("A320-232", "A32", "320"),
    ("A321-211", "A32", "321"),
    ("DC-9-82(MD-82)", "DC98", ""),
    ("MD-88", "MD88", ""),
    ("MD 83", "MD 83", ""),
    ("EMB-145XR", "EMB14", "145"),
    ("ATR 72-212", "ATR 72", "212"),
    ("T210N", "T21", "210"),
    ("210-5(205)", "210", "210"),
    ("1234", "123", "123"),
    ("60", "", ""),
    ("G-IV", "", ""),
    ("", "", ""),
    (None, None, None),
]


def test_model_family_and_number(spark):
    df = spark.createDataFrame([(m,) for m, _, _ in MODEL_CASES], "model string")
    got = df.select("model", model_family("model").alias("f"), model_number("model").alias("n")).collect()
    assert [(r.model, r.f, r.n) for r in got] == MODEL_CASES


def test_label_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("BOEING", "737"), (None, "737"), ("GULFSTREAM", "")], "m string, f string")
    got = [r[0] for r in df.select(aircraft_label("m", "f")).collect()]
    assert got == ["BOEING 737", None, "GULFSTREAM "]


def test_status_and_time_helpers(spark):
    df = spark.createDataFrame(
        [(" Cancelled\t", "2024-03-01 23:30:00", "2024-03-02 00:45:30")], "s string, a string, b string"
    ).select("s", F.to_timestamp("a").alias("a"), F.to_timestamp("b").alias("b"))
    row = df.select(
        clean_status("s").alias("s"), minutes_between("a", "b").alias("m"), utc_date("b").alias("d")
    ).first()
    assert row.s == "cancelled"
    assert row.m == pytest.approx(75.5)
    assert str(row.d) == "2024-03-02"


def test_report_lines_byte_for_byte(spark):
    df = spark.createDataFrame(
        [(" Aster Air", ["BOEING 737", "AIRBUS A32"], None, 5), ("Birch", ["GULFSTREAM "], "172", 12)],
        "name string, labels array<string>, model string, n long",
    )
    got = df.select(ranking_line("name", "labels"), model_line("Cessna", "model", "n")).collect()
    assert got[0][0] == " Aster Air \t[BOEING 737, AIRBUS A32]"
    assert got[1][0] == "Birch \t[GULFSTREAM ]"
    assert got[0][1] == "Cessna None\t5"
    assert got[1][1] == "Cessna 172\t12"
