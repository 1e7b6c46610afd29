"""Most-flown aircraft types per airline, carrier, route and overall.

The flight fact is joined to two small dimensions: the airline list (code to
name and country) and the aircraft registry (tail to manufacturer and model
family).  Both joins are exact and every matching combination counts, so a
carrier code listed twice or a tail registered twice multiplies the flights
it carries.  Flights are first counted per (carrier, tail), so a hot carrier
or placeholder tail is one row by the time it is joined, and Spark picks the
joins from the real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.aircraft import aircraft_label, model_family
from fleetscope.functions.reports import ranking_line
from fleetscope.operators.dedup import latest_per_key
from fleetscope.operators.joins import WEIGHT, weighted
from fleetscope.operators.ranking import (
    global_rank_with_ties,
    ordered_labels,
    rank_by_count,
    top_k_with_ties,
)
from fleetscope.sources.sinks import write_lines
from fleetscope.sources.tables import TableSource

DEFAULT_COUNTRY = "United States"


def registry_types(aircrafts: DataFrame) -> DataFrame:
    """(tailnum, manufacturer, model_family) of registry rows with a known type.

    The family regex runs here, once per registered aircraft.
    """
    return (
        aircrafts.select("tailnum", "manufacturer", model_family("model").alias("model_family"))
        .where(
            F.col("tailnum").isNotNull()
            & F.col("manufacturer").isNotNull()
            & F.col("model_family").isNotNull()
        )
    )


def airline_rows(airlines: DataFrame, by: list[str], country: str | None) -> DataFrame:
    cond = F.col("name").isNotNull() & F.col("carrier_code").isNotNull()
    if country is not None:
        cond = cond & (F.col("country") == F.lit(country))
    else:
        cond = cond & F.col("country").isNotNull()
    return airlines.where(cond).select("carrier_code", *by)


def type_counts_by(
    flights: DataFrame,
    aircrafts: DataFrame,
    keys: list[str],
    airlines: DataFrame | None = None,
    airline_cols: list[str] | None = None,
    country: str | None = None,
) -> DataFrame:
    """Flights per (``keys``..., manufacturer, model_family) as ``n_flights``.

    ``keys`` are flight columns, or airline columns when ``airlines`` is
    given (then flights join it on carrier_code first).
    """
    types = registry_types(aircrafts)
    fact_keys = ["carrier_code", "tail_number"] if airlines is not None else [*keys, "tail_number"]
    fact = flights.select(*fact_keys).where(F.col("tail_number").isNotNull())
    fact = weighted(fact, fact_keys)
    if airlines is not None:
        dim = airline_rows(airlines, airline_cols or keys, country)
        fact = fact.join(dim, "carrier_code")
    joined = fact.join(types, F.col("tail_number") == F.col("tailnum"))
    return joined.groupBy(*keys, "manufacturer", "model_family").agg(
        F.sum(WEIGHT).alias("n_flights")
    )


def airline_type_counts(
    flights: DataFrame,
    airlines: DataFrame,
    aircrafts: DataFrame,
    country: str | None = DEFAULT_COUNTRY,
) -> DataFrame:
    """(name, manufacturer, model_family, n_flights) for airlines of
    ``country``, or (country, name, ...) for every country when it is None."""
    by = ["name"] if country is not None else ["country", "name"]
    return type_counts_by(flights, aircrafts, by, airlines=airlines, country=country)


def airline_top_aircraft(
    flights: DataFrame,
    airlines: DataFrame,
    aircrafts: DataFrame,
    country: str = DEFAULT_COUNTRY,
    k: int = 5,
) -> DataFrame:
    """For each airline name of ``country``, its most-flown aircraft types up
    to rank ``k`` with ties, best first: columns (name, aircraft).

    Airlines sharing a name are merged; an airline without any flight on a
    registered, typed aircraft has no row.
    """
    counts = airline_type_counts(flights, airlines, aircrafts, country)
    ranked = top_k_with_ties(counts, ["name"], "n_flights", k)
    labelled = ranked.withColumn("label", aircraft_label("manufacturer", "model_family"))
    return ordered_labels(labelled, ["name"], "rank", "label", "aircraft")


def airline_top_aircraft_all_countries(
    flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame, k: int = 5
) -> DataFrame:
    """The airline ranking for every country at once: (country, name, aircraft)."""
    counts = airline_type_counts(flights, airlines, aircrafts, country=None)
    ranked = top_k_with_ties(counts, ["country", "name"], "n_flights", k)
    labelled = ranked.withColumn("label", aircraft_label("manufacturer", "model_family"))
    return ordered_labels(labelled, ["country", "name"], "rank", "label", "aircraft")


def airline_aircraft_ranking_full(
    flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Every (name, manufacturer, model_family) of ``country`` with its flight
    count and rank, without the top-k cut."""
    counts = airline_type_counts(flights, airlines, aircrafts, country)
    return rank_by_count(counts, ["name"], "n_flights").select(
        "name", "manufacturer", "model_family", "n_flights", F.col("rank").cast("int")
    )


def airline_top_aircraft_by_code(flights: DataFrame, aircrafts: DataFrame, k: int = 5) -> DataFrame:
    """Most-flown aircraft types per raw carrier code, up to rank ``k`` with
    ties: (carrier_code, aircraft).  The airline list is not consulted."""
    counts = type_counts_by(
        flights.where(F.col("carrier_code").isNotNull()), aircrafts, ["carrier_code"]
    )
    ranked = top_k_with_ties(counts, ["carrier_code"], "n_flights", k)
    labelled = ranked.withColumn("label", aircraft_label("manufacturer", "model_family"))
    return ordered_labels(labelled, ["carrier_code"], "rank", "label", "aircraft")


def top_aircraft_types_overall(flights: DataFrame, aircrafts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-flown (manufacturer, model_family) pairs over all
    flights, ties at the cut kept: (manufacturer, model_family, n_flights, rank)."""
    counts = type_counts_by(flights, aircrafts, [])
    return global_rank_with_ties(counts, "n_flights", k).select(
        "manufacturer", "model_family", "n_flights", "rank"
    )


def route_top_aircraft(
    flights: DataFrame, aircrafts: DataFrame, k: int = 3, deduplicated: bool = False
) -> DataFrame:
    """Per (origin, destination), the aircraft labels flown most often over
    each flight's latest report, up to rank ``k`` with ties.  With
    ``deduplicated``, ``flights`` already holds one current report per flight."""
    latest = flights.select("flight_id", "reported_at", "origin", "destination", "tail_number")
    if not deduplicated:
        latest = latest_per_key(latest)
    counts = type_counts_by(latest, aircrafts, ["origin", "destination"])
    labelled = counts.select(
        "origin",
        "destination",
        aircraft_label("manufacturer", "model_family").alias("label"),
        "n_flights",
    )
    return top_k_with_ties(labelled, ["origin", "destination"], "n_flights", k).select(
        "origin", "destination", "label", "n_flights", F.col("rank").cast("int")
    )


def airline_top_aircraft_lines(ranking: DataFrame) -> DataFrame:
    """Report lines 'name \\t[label, label]' of a ranking, one per airline."""
    return ranking.select(ranking_line("name", "aircraft").alias("line"), "name")


# Jobs over a folder of tables ------------------------------------------------

_FLIGHT_KEYS = ("carrier_code", "tail_number")
_REGISTRY_TYPE_COLS = ("tailnum", "manufacturer", "model")
_AIRLINE_COLS = ("carrier_code", "name", "country")


def _inputs(spark: SparkSession, data_dir: str, flight_cols=_FLIGHT_KEYS, **layout):
    src = TableSource(spark, data_dir, **layout)
    return (
        src.table("flights", *flight_cols),
        src.table("airlines", *_AIRLINE_COLS),
        src.table("aircrafts", *_REGISTRY_TYPE_COLS),
    )


def airline_top_aircraft_job(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY, k: int = 5, **layout
) -> DataFrame:
    """Each airline's most-flown aircraft types up to rank ``k``, for the airlines
    of ``country``.  ``layout`` says how the tables are stored, as ``TableSource`` takes it."""
    return airline_top_aircraft(*_inputs(spark, data_dir, **layout), country=country, k=k)


def airline_top_aircraft_all_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flights, airlines, aircrafts = _inputs(spark, data_dir)
    return airline_top_aircraft_all_countries(flights, airlines, aircrafts)


def airline_aircraft_ranking_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flights, airlines, aircrafts = _inputs(spark, data_dir)
    return airline_aircraft_ranking_full(flights, airlines, aircrafts)


def airline_top_aircraft_by_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flights, _, aircrafts = _inputs(spark, data_dir)
    return airline_top_aircraft_by_code(flights, aircrafts)


def top_aircraft_types_overall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flights, _, aircrafts = _inputs(spark, data_dir)
    return top_aircraft_types_overall(flights, aircrafts)


def airline_top_aircraft_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the airline ranking as UTF-8 text lines, in ascending binary
    order of name, in place of those of the last run; return the written lines."""
    lines = airline_top_aircraft_lines(airline_top_aircraft_job(spark, data_dir))
    return write_lines(lines, "airline_top_aircraft", order_by=["name"])


def route_top_aircraft_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flights, _, aircrafts = _inputs(
        spark, data_dir, ("flight_id", "reported_at", "origin", "destination", "tail_number")
    )
    return route_top_aircraft(flights, aircrafts)


# The same results stated in DuckDB SQL over the tables as views, for tests ----

_TYPES_SQL = """
  types AS (
    SELECT tailnum, manufacturer,
           regexp_extract(replace(model, '-', ''), '.+?[0-9]{2}', 0) AS model_family
    FROM aircrafts
    WHERE manufacturer IS NOT NULL AND model IS NOT NULL
  )"""

_LATEST_SQL = """
  latest AS (
    SELECT * FROM flights
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
  )"""

AIRLINE_TOP_AIRCRAFT_SQL = f"""
WITH {_TYPES_SQL},
  counts AS (
    SELECT al.name, t.manufacturer, t.model_family, count(*) AS n
    FROM airlines al
    JOIN flights f ON f.carrier_code = al.carrier_code
    JOIN types t ON t.tailnum = f.tail_number
    WHERE al.country = 'United States' AND al.name IS NOT NULL
    GROUP BY 1, 2, 3
  ),
  ranked AS (
    SELECT *, rank() OVER (PARTITION BY name ORDER BY n DESC) AS rnk FROM counts
  )
SELECT name,
       list(manufacturer || ' ' || model_family
            ORDER BY rnk, manufacturer || ' ' || model_family) AS aircraft
FROM ranked WHERE rnk <= 5
GROUP BY name
"""

AIRLINE_TOP_AIRCRAFT_REPORT_SQL = f"""
SELECT name || ' ' || chr(9) || '[' || array_to_string(aircraft, ', ') || ']' AS line
FROM ({AIRLINE_TOP_AIRCRAFT_SQL})
"""

AIRLINE_TOP_AIRCRAFT_ALL_COUNTRIES_SQL = f"""
WITH {_TYPES_SQL},
  counts AS (
    SELECT al.country, al.name, t.manufacturer, t.model_family, count(*) AS n
    FROM airlines al
    JOIN flights f ON f.carrier_code = al.carrier_code
    JOIN types t ON t.tailnum = f.tail_number
    WHERE al.country IS NOT NULL AND al.name IS NOT NULL
    GROUP BY 1, 2, 3, 4
  ),
  ranked AS (
    SELECT *, rank() OVER (PARTITION BY country, name ORDER BY n DESC) AS rnk FROM counts
  )
SELECT country, name,
       list(manufacturer || ' ' || model_family
            ORDER BY rnk, manufacturer || ' ' || model_family) AS aircraft
FROM ranked WHERE rnk <= 5
GROUP BY country, name
"""

AIRLINE_AIRCRAFT_RANKING_FULL_SQL = f"""
WITH {_TYPES_SQL},
  counts AS (
    SELECT al.name, t.manufacturer, t.model_family, count(*) AS n_flights
    FROM airlines al
    JOIN flights f ON f.carrier_code = al.carrier_code
    JOIN types t ON t.tailnum = f.tail_number
    WHERE al.country = 'United States' AND al.name IS NOT NULL
    GROUP BY 1, 2, 3
  )
SELECT name, manufacturer, model_family, n_flights,
       CAST(rank() OVER (PARTITION BY name ORDER BY n_flights DESC) AS INTEGER) AS rank
FROM counts
"""

AIRLINE_TOP_AIRCRAFT_BY_CODE_SQL = f"""
WITH {_TYPES_SQL},
  counts AS (
    SELECT f.carrier_code, t.manufacturer, t.model_family, count(*) AS n
    FROM flights f JOIN types t ON t.tailnum = f.tail_number
    WHERE f.carrier_code IS NOT NULL
    GROUP BY 1, 2, 3
  ),
  ranked AS (
    SELECT *, rank() OVER (PARTITION BY carrier_code ORDER BY n DESC) AS rnk FROM counts
  )
SELECT carrier_code,
       list(manufacturer || ' ' || model_family
            ORDER BY rnk, manufacturer || ' ' || model_family) AS aircraft
FROM ranked WHERE rnk <= 5
GROUP BY carrier_code
"""

TOP_AIRCRAFT_TYPES_OVERALL_SQL = f"""
WITH {_TYPES_SQL},
  counts AS (
    SELECT t.manufacturer, t.model_family, count(*) AS n_flights
    FROM flights f JOIN types t ON t.tailnum = f.tail_number
    GROUP BY 1, 2
  ),
  ranked AS (
    SELECT *, CAST(rank() OVER (ORDER BY n_flights DESC) AS INTEGER) AS rank FROM counts
  )
SELECT manufacturer, model_family, n_flights, rank FROM ranked WHERE rank <= 10
"""

ROUTE_TOP_AIRCRAFT_SQL = f"""
WITH {_TYPES_SQL}, {_LATEST_SQL},
  counts AS (
    SELECT l.origin, l.destination, t.manufacturer || ' ' || t.model_family AS label,
           count(*) AS n_flights
    FROM latest l JOIN types t ON t.tailnum = l.tail_number
    GROUP BY 1, 2, 3
  ),
  ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY origin, destination ORDER BY n_flights DESC)
                   AS INTEGER) AS rank
    FROM counts
  )
SELECT origin, destination, label, n_flights, rank FROM ranked WHERE rank <= 3
"""
