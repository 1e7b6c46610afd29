"""The individual steps of the airline and model rankings, each runnable on
its own over whole tables.

A data team uses these to inspect a ranking stage by stage: the scans with
cleaned headers, the country and manufacturer filters, the exact joins,
the counts, the ranks and the ordered outputs.  Each step is the same
DataFrame code the rankings are built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.aircraft import model_family
from fleetscope.operators.ranking import top_k_with_ties
from fleetscope.plans.models import DEFAULT_MANUFACTURER, flights_per_registered_tail
from fleetscope.plans.rankings import (
    DEFAULT_COUNTRY,
    airline_top_aircraft,
    airline_type_counts,
    registry_types,
)
from fleetscope.sources.tables import TableSource

TOP_K = 5


def _src(spark: SparkSession, data_dir: str) -> TableSource:
    return TableSource(spark, data_dir)


def trim_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight table with spaces and tabs stripped from its column names."""
    return _src(spark, data_dir).read("flights")


def select_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two flight columns the airline ranking needs."""
    return _src(spark, data_dir).table("flights", "carrier_code", "tail_number")


def rename_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with ``tailnum`` renamed to ``tail_number``."""
    reg = _src(spark, data_dir).table("aircrafts", "tailnum", "manufacturer", "model")
    return reg.withColumnRenamed("tailnum", "tail_number")


def filter_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline rows of one country, matched exactly."""
    airlines = _src(spark, data_dir).table("airlines", "carrier_code", "name", "country")
    return airlines.where(F.col("country") == F.lit(DEFAULT_COUNTRY))


def drop_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline rows of one country without the country column."""
    return filter_country_job(spark, data_dir).drop("country")


def filter_manufacturer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of one manufacturer, matched exactly."""
    reg = _src(spark, data_dir).table("aircrafts", "tailnum", "manufacturer", "model")
    return reg.where(F.col("manufacturer") == F.lit(DEFAULT_MANUFACTURER))


def derive_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with ``model`` replaced by its model family."""
    reg = _src(spark, data_dir).table("aircrafts", "tailnum", "manufacturer", "model")
    return reg.withColumn("model", model_family("model"))


def strip_hyphens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry model with every hyphen removed."""
    reg = _src(spark, data_dir).table("aircrafts", "tailnum", "model")
    return reg.select("tailnum", "model", F.regexp_replace("model", "-", "").alias("model_plain"))


def join_left_using_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline rows of one country left-joined to flights on carrier_code,
    with one merged key column; airlines without flights keep a NULL tail.

    The preserved side is the small one, so the join is written as a
    broadcast inner join plus the airline rows whose code no flight carries
    (found against the flights' distinct codes); no shuffle meets the hot
    carrier codes of the flights.
    """
    airlines = drop_column_job(spark, data_dir)
    flights = select_columns_job(spark, data_dir)
    matched = flights.join(airlines, "carrier_code").select(
        "carrier_code", "name", "tail_number"
    )
    flown = flights.select("carrier_code").where(F.col("carrier_code").isNotNull()).distinct()
    unmatched = airlines.join(flown, "carrier_code", "left_anti").select(
        "carrier_code", "name", F.lit(None).cast("string").alias("tail_number")
    )
    return matched.unionByName(unmatched)


def filter_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline-flight rows whose airline has a name."""
    return join_left_using_job(spark, data_dir).where(F.col("name").isNotNull())


def join_inner_on_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights joined to the registry where tail_number equals tailnum; both
    key columns are kept and every matching pair is a row."""
    src = _src(spark, data_dir)
    flights = src.table("flights", "carrier_code", "tail_number")
    reg = src.table("aircrafts", "tailnum", "manufacturer", "model")
    return flights.join(
        reg, F.col("tail_number") == F.col("tailnum")
    )


def drop_null_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named airline flights of one country on registered aircraft as
    (name, manufacturer, model family), rows with any NULL dropped."""
    src = _src(spark, data_dir)
    registry = src.table("aircrafts", "tailnum", "manufacturer", "model")
    types = registry_types(registry)
    rows = filter_not_null_job(spark, data_dir).join(
        types, F.col("tail_number") == F.col("tailnum")
    )
    return rows.select("name", "manufacturer", "model_family").dropna(how="any")


def join_left_broadcast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One manufacturer's registry rows left-joined to their flight counts
    (one row per registered tail, broadcast); unflown aircraft get 0."""
    reg = filter_manufacturer_job(spark, data_dir)
    per_tail = flights_per_registered_tail(_src(spark, data_dir).table("flights", "tail_number"), reg)
    joined = reg.join(
        per_tail, F.col("tailnum") == F.col("tail_number"), "left"
    )
    return joined.select(
        "tailnum", "manufacturer", "model", F.coalesce("n_tail_flights", F.lit(0)).alias("n_flights")
    )


def _ranking_inputs(spark: SparkSession, data_dir: str):
    src = _src(spark, data_dir)
    return (
        src.table("flights", "carrier_code", "tail_number"),
        src.table("airlines", "carrier_code", "name", "country"),
        src.table("aircrafts", "tailnum", "manufacturer", "model"),
    )


def count_by_airline_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per (airline name, manufacturer, model family) of one country."""
    return airline_type_counts(*_ranking_inputs(spark, data_dir))


def top_k_per_airline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (name, manufacturer, model family) counts with rank <= 5 per name,
    ties kept."""
    counts = airline_type_counts(*_ranking_inputs(spark, data_dir))
    return top_k_with_ties(counts, ["name"], "n_flights", TOP_K).select(
        "name", "manufacturer", "model_family", "n_flights", F.col("rank").cast("int")
    )


def sort_by_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept pairs in ascending rank, then name and label, as a total order."""
    return top_k_per_airline_job(spark, data_dir).orderBy(
        "rank", "name", "manufacturer", "model_family"
    )


def sort_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline ranking sorted by name in binary order."""
    return airline_top_aircraft(*_ranking_inputs(spark, data_dir)).orderBy("name")


def struct_wrap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline ranking with each label wrapped in a one-field struct
    ``aircraft``, the row shape of a collected ranking."""
    ranking = airline_top_aircraft(*_ranking_inputs(spark, data_dir))
    wrapped = F.transform("aircraft", lambda label: F.struct(label.alias("aircraft")))
    return ranking.select("name", wrapped.alias("aircrafts_per_airline"))


def sort_by_count_desc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model number of one manufacturer with its flights (unflown
    aircraft count one), largest first, then model with NULL last."""
    from fleetscope.plans.models import top_models_by_flights

    src = _src(spark, data_dir)
    counts = top_models_by_flights(
        src.table("flights", "tail_number"),
        src.table("aircrafts", "tailnum", "manufacturer", "model"),
        k=None,
    )
    return counts


# The same results stated in DuckDB SQL over the tables as views, for tests ----

SELECT_COLUMNS_SQL = "SELECT carrier_code, tail_number FROM flights"

RENAME_COLUMN_SQL = "SELECT tailnum AS tail_number, manufacturer, model FROM aircrafts"

FILTER_COUNTRY_SQL = """
SELECT carrier_code, name, country FROM airlines WHERE country = 'United States'
"""

DROP_COLUMN_SQL = "SELECT carrier_code, name FROM airlines WHERE country = 'United States'"

FILTER_MANUFACTURER_SQL = """
SELECT tailnum, manufacturer, model FROM aircrafts WHERE manufacturer = 'CESSNA'
"""

DERIVE_COLUMN_SQL = """
SELECT tailnum, manufacturer, regexp_extract(replace(model, '-', ''), '.+?[0-9]{2}', 0) AS model
FROM aircrafts
"""

STRIP_HYPHENS_SQL = "SELECT tailnum, model, replace(model, '-', '') AS model_plain FROM aircrafts"

JOIN_LEFT_USING_SQL = """
SELECT a.carrier_code, a.name, f.tail_number
FROM airlines a LEFT JOIN flights f ON f.carrier_code = a.carrier_code
WHERE a.country = 'United States'
"""

FILTER_NOT_NULL_SQL = """
SELECT a.carrier_code, a.name, f.tail_number
FROM airlines a LEFT JOIN flights f ON f.carrier_code = a.carrier_code
WHERE a.country = 'United States' AND a.name IS NOT NULL
"""

JOIN_INNER_ON_SQL = """
SELECT f.carrier_code, f.tail_number, a.tailnum, a.manufacturer, a.model
FROM flights f JOIN aircrafts a ON a.tailnum = f.tail_number
"""

DROP_NULL_ROWS_SQL = """
SELECT a.name, ac.manufacturer, regexp_extract(replace(ac.model, '-', ''), '.+?[0-9]{2}', 0) AS model_family
FROM airlines a JOIN flights f ON f.carrier_code = a.carrier_code
JOIN aircrafts ac ON ac.tailnum = f.tail_number
WHERE a.country = 'United States' AND a.name IS NOT NULL
  AND ac.manufacturer IS NOT NULL AND ac.model IS NOT NULL
"""

JOIN_LEFT_BROADCAST_SQL = """
SELECT ac.tailnum, ac.manufacturer, ac.model, count(f.tail_number) AS n_flights
FROM (SELECT row_number() OVER () AS rid, * FROM aircrafts WHERE manufacturer = 'CESSNA') ac
LEFT JOIN flights f ON f.tail_number = ac.tailnum
GROUP BY ac.rid, ac.tailnum, ac.manufacturer, ac.model
"""

COUNT_BY_AIRLINE_MODEL_SQL = """
SELECT a.name, ac.manufacturer,
       regexp_extract(replace(ac.model, '-', ''), '.+?[0-9]{2}', 0) AS model_family,
       count(*) AS n_flights
FROM airlines a JOIN flights f ON f.carrier_code = a.carrier_code
JOIN aircrafts ac ON ac.tailnum = f.tail_number
WHERE a.country = 'United States' AND a.name IS NOT NULL
  AND ac.manufacturer IS NOT NULL AND ac.model IS NOT NULL
GROUP BY 1, 2, 3
"""

TOP_K_PER_AIRLINE_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY name ORDER BY n_flights DESC) AS INTEGER) AS rank
  FROM ({COUNT_BY_AIRLINE_MODEL_SQL})
) WHERE rank <= 5
"""

SORT_BY_RANK_SQL = f"""
SELECT * FROM ({TOP_K_PER_AIRLINE_SQL}) ORDER BY rank, name, manufacturer, model_family
"""

SORT_BY_COUNT_DESC_SQL = """
SELECT regexp_extract(ac.model, '[0-9]{3}', 0) AS model, count(*) AS n_flights
FROM aircrafts ac LEFT JOIN flights f ON f.tail_number = ac.tailnum
WHERE ac.manufacturer = 'CESSNA'
GROUP BY 1
ORDER BY 2 DESC, 1 ASC NULLS LAST
"""
