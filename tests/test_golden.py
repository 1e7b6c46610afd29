"""A small hand-worked dataset with ties, shared codes and names, NULLs,
unflown and unregistered aircraft, and its expected report lines.  The
airlines, tails and counts are made up for the test."""

from pyspark.sql import types as T

from fleetscope.functions.reports import ranking_line
from fleetscope.plans.models import model_number_flight_counts, top_models_by_flights, top_models_lines
from fleetscope.plans.rankings import airline_top_aircraft

AIRLINES = [
    ("A1", "Aster Air", "United States"),
    ("A2", "Aster Air", "United States"),
    ("B1", "Birch Air", "United States"),
    ("B1", "Cedar Air", "United States"),
    ("N0", None, "United States"),
    (None, "Codeless Air", "United States"),
    ("I1", "Idle Air", "United States"),
    ("C1", "Maple Air", "Canada"),
    ("U1", "Nowhere Air", None),
]
AIRCRAFTS = [
    ("T1", "BOEING", "737-7H4"), ("T2", "BOEING", "737-3H4"), ("T3", "AIRBUS", "A320-232"),
    ("T4", "AIRBUS", "A319-131"), ("T5", "EMBRAER", "EMB-145XR"),
    ("T6", "MCDONNELL DOUGLAS", "DC-9-82(MD-82)"), ("T7", "BOEING", "757-222"),
    ("T8", "GULFSTREAM", "G-IV"), ("T9", None, None),
    ("K1", "CESSNA", "172E"), ("K2", "CESSNA", "172M"), ("K3", "CESSNA", "T210N"),
    ("K4", "CESSNA", "550"), ("K5", "CESSNA", "182A"), ("K6", "Cessna", "172P"),
    ("K7", "CESSNA", "CITATION X"), ("K8", "CESSNA", None),
]
# (carrier_code, tail_number, copies)
FLIGHTS = [
    ("A1", "T1", 3), ("A2", "T2", 3), ("A1", "T3", 5), ("A1", "T4", 4), ("A1", "T5", 3),
    ("A1", "T6", 2), ("A1", "T7", 2), ("A1", "T8", 1), ("A1", "T9", 9), ("A1", None, 9),
    ("A1", "ZZ", 9), ("B1", "T8", 2), ("B1", "T1", 1), ("N0", "T1", 9), (None, "T1", 9),
    ("C1", "K1", 4), ("C1", "K3", 3), ("C1", "K6", 9), ("U1", "K5", 2),
]


def _tables(spark):
    airlines = spark.createDataFrame(AIRLINES, "carrier_code string, name string, country string")
    aircrafts = spark.createDataFrame(AIRCRAFTS, "tailnum string, manufacturer string, model string")
    rows = [(c, t) for c, t, n in FLIGHTS for _ in range(n)]
    flights = spark.createDataFrame(rows, T.StructType.fromDDL("carrier_code string, tail_number string"))
    return flights, airlines, aircrafts


def _lines(df):
    return [r[0] for r in df.select(ranking_line("name", "aircraft")).orderBy("name").collect()]


def test_united_states_ranking(spark):
    flights, airlines, aircrafts = _tables(spark)
    assert _lines(airline_top_aircraft(flights, airlines, aircrafts)) == [
        "Aster Air \t[BOEING 737, AIRBUS A32, AIRBUS A31, EMBRAER EMB14, BOEING 757, MCDONNELL DOUGLAS DC98]",
        "Birch Air \t[GULFSTREAM , BOEING 737]",
        "Cedar Air \t[GULFSTREAM , BOEING 737]",
    ]


def test_canada_ranking_is_case_sensitive(spark):
    flights, airlines, aircrafts = _tables(spark)
    assert _lines(airline_top_aircraft(flights, airlines, aircrafts, country="Canada")) == [
        "Maple Air \t[Cessna 172, CESSNA 172, CESSNA T21]"
    ]


def test_top_models_lines(spark):
    flights, _, aircrafts = _tables(spark)
    top = top_models_lines(top_models_by_flights(flights, aircrafts))
    assert [r.line for r in top.collect()] == ["Cessna 172\t5", "Cessna 210\t3", "Cessna 182\t2"]
    six = top_models_by_flights(flights, aircrafts, k=6).collect()
    assert [(r.model, r.n_flights) for r in six[3:]] == [("", 1), ("550", 1), (None, 1)]
    flown = top_models_by_flights(flights, aircrafts, count_unflown=False).collect()
    assert flown[0].n_flights == 4


def test_model_counts_both_ways(spark):
    flights, _, aircrafts = _tables(spark)
    got = {r.model: tuple(r)[1:] for r in model_number_flight_counts(flights, aircrafts).collect()}
    assert got["172"] == (2, 4, 5)
    assert got[None] == (1, 0, 1)


def test_empty_input_keeps_schema(spark):
    flights, airlines, aircrafts = _tables(spark)
    empty = flights.limit(0)
    out = airline_top_aircraft(empty, airlines, aircrafts)
    assert out.count() == 0
    assert out.columns == ["name", "aircraft"]
