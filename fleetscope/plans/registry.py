"""Aircraft-registry queries: fleet counts, model normalisation, data-quality
findings, previews and the registry's schema.

The registry is a small dimension (hundreds of thousands of rows at full
scale).  Where flights are involved they are reduced to the registered tails
that actually flew before meeting it, so no query joins raw flights to the
registry by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.aircraft import aircraft_label, model_family, model_number
from fleetscope.functions.flight import strip_space
from fleetscope.plans.models import DEFAULT_MANUFACTURER, flights_per_registered_tail
from fleetscope.sources.tables import TableSource, clean_name

# Registry columns listed for one manufacturer, in listing order.
LISTING_COLUMNS = ("manufacturer", "model", "type", "engine_type", "tailnum", "aircraft_type")


def fleet_by_model(aircrafts: DataFrame, manufacturer: str = DEFAULT_MANUFACTURER) -> DataFrame:
    """Registered aircraft of ``manufacturer`` per raw model string, largest
    first, then model with NULL last: (model, n_aircraft)."""
    return (
        aircrafts.where(F.col("manufacturer") == F.lit(manufacturer))
        .groupBy("model")
        .agg(F.count(F.lit(1)).alias("n_aircraft"))
        .orderBy(F.col("n_aircraft").desc(), F.col("model").asc_nulls_last())
    )


def manufacturer_aircraft(
    aircrafts: DataFrame,
    manufacturer: str = DEFAULT_MANUFACTURER,
    columns: tuple[str, ...] | None = LISTING_COLUMNS,
) -> DataFrame:
    """Every registry row of ``manufacturer`` (exact match), repeats kept,
    with ``columns`` (all columns when None)."""
    rows = aircrafts.where(F.col("manufacturer") == F.lit(manufacturer))
    return rows if columns is None else rows.select(*columns)


def aircraft_model_normalized(aircrafts: DataFrame) -> DataFrame:
    """Every registry row with its model family, model number and label."""
    return aircrafts.select(
        "tailnum",
        "manufacturer",
        "model",
        model_family("model").alias("model_family"),
        model_number("model").alias("model_number"),
        aircraft_label("manufacturer", model_family("model")).alias("label"),
    )


def model_family_catalog(aircrafts: DataFrame) -> DataFrame:
    """Per (manufacturer, model_family): registry rows and distinct raw models."""
    return (
        aircrafts.where(F.col("manufacturer").isNotNull() & F.col("model").isNotNull())
        .select("manufacturer", "model", model_family("model").alias("model_family"))
        .groupBy("manufacturer", "model_family")
        .agg(
            F.count(F.lit(1)).alias("n_aircraft"),
            F.countDistinct("model").alias("n_models"),
        )
    )


def canonical_manufacturer(manufacturer: Column | str) -> Column:
    """Manufacturer without surrounding white space, upper-cased."""
    c = F.col(manufacturer) if isinstance(manufacturer, str) else manufacturer
    return F.upper(strip_space(c))


def manufacturer_spelling_variants(aircrafts: DataFrame) -> DataFrame:
    """Raw manufacturer spellings that share a canonical form with at least
    one other spelling: (canonical, spelling, n_aircraft)."""
    spellings = (
        aircrafts.where(F.col("manufacturer").isNotNull())
        .groupBy(F.col("manufacturer").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("n_aircraft"))
        .withColumn("canonical", canonical_manufacturer("spelling"))
    )
    w = Window.partitionBy("canonical")
    return (
        spellings.withColumn("_n", F.count(F.lit(1)).over(w))
        .where(F.col("_n") >= 2)
        .select("canonical", "spelling", "n_aircraft")
    )


def duplicate_tail_registrations(aircrafts: DataFrame) -> DataFrame:
    """Tail numbers registered more than once, with their distinct models and
    manufacturers."""
    return (
        aircrafts.groupBy("tailnum")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("model").alias("n_models"),
            F.countDistinct("manufacturer").alias("n_manufacturers"),
        )
        .where(F.col("n_rows") >= 2)
    )


def _total_order(columns, descending: bool = False) -> list[Column]:
    if descending:
        return [F.col(c).desc_nulls_first() for c in columns]
    return [F.col(c).asc_nulls_last() for c in columns]


def registry_head_rows(aircrafts: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` registry rows ordered by every column, NULLs last."""
    return aircrafts.orderBy(*_total_order(aircrafts.columns)).limit(n)


def registry_tail_rows(aircrafts: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` rows of the same order as :func:`registry_head_rows`,
    returned in that order.  Found as the first ``n`` of the reversed order,
    so only a bounded top-n is kept per partition."""
    cols = aircrafts.columns
    return aircrafts.orderBy(*_total_order(cols, descending=True)).limit(n).orderBy(
        *_total_order(cols)
    )


def schema_table(df: DataFrame) -> DataFrame:
    """The schema of ``df`` as rows (position, column_name, data_type):
    position from 1, names without surrounding spaces and tabs, types by
    their simple lower-case names ('string', 'int', 'date', ...)."""
    spark = df.sparkSession
    rows = [
        (i + 1, clean_name(f.name), f.dataType.simpleString())
        for i, f in enumerate(df.schema.fields)
    ]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def unflown_aircraft(aircrafts: DataFrame, flights: DataFrame) -> DataFrame:
    """Registry rows, repeats kept, whose tailnum appears in no flight."""
    reg = aircrafts.select("tailnum", "manufacturer", "model", "status")
    flown = flights_per_registered_tail(flights, reg).select("tail_number")
    return reg.join(
        flown, F.col("tailnum") == F.col("tail_number"), "left_anti"
    )


def manufacturer_fleet_summary(aircrafts: DataFrame, flights: DataFrame) -> DataFrame:
    """Per raw manufacturer (NULL a group of its own): registry rows, distinct
    tails, tails that flew, and flights of those tails (once per group)."""
    pairs = aircrafts.groupBy("manufacturer", "tailnum").agg(F.count(F.lit(1)).alias("_rows"))
    per_tail = flights_per_registered_tail(flights, aircrafts)
    joined = pairs.join(
        per_tail, F.col("tailnum") == F.col("tail_number"), "left"
    )
    return joined.groupBy("manufacturer").agg(
        F.sum("_rows").cast("long").alias("n_aircraft"),
        F.count("tailnum").alias("n_tails"),
        F.count("tail_number").alias("n_flown_tails"),
        F.coalesce(F.sum("n_tail_flights"), F.lit(0)).cast("long").alias("n_flights"),
    )


# Jobs over a folder of tables ------------------------------------------------


def fleet_by_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_by_model(TableSource(spark, data_dir).table("aircrafts", "manufacturer", "model"))


def manufacturer_aircraft_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return manufacturer_aircraft(TableSource(spark, data_dir).table("aircrafts", *LISTING_COLUMNS))


def aircraft_model_normalized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft_model_normalized(
        TableSource(spark, data_dir).table("aircrafts", "tailnum", "manufacturer", "model")
    )


def model_family_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_family_catalog(TableSource(spark, data_dir).table("aircrafts", "manufacturer", "model"))


def manufacturer_spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return manufacturer_spelling_variants(TableSource(spark, data_dir).table("aircrafts", "manufacturer"))


def duplicate_tail_registrations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_tail_registrations(
        TableSource(spark, data_dir).table("aircrafts", "tailnum", "model", "manufacturer")
    )


def registry_head_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_head_rows(TableSource(spark, data_dir).full("aircrafts"))


def registry_tail_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_tail_rows(TableSource(spark, data_dir).full("aircrafts"))


def inferred_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry's column names and types as a table, one row per column."""
    return schema_table(TableSource(spark, data_dir).read("aircrafts"))


def unflown_aircraft_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = TableSource(spark, data_dir)
    return unflown_aircraft(
        src.table("aircrafts", "tailnum", "manufacturer", "model", "status"),
        src.table("flights", "tail_number"),
    )


def manufacturer_fleet_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = TableSource(spark, data_dir)
    return manufacturer_fleet_summary(
        src.table("aircrafts", "manufacturer", "tailnum"), src.table("flights", "tail_number")
    )


# The same results stated in DuckDB SQL over the tables as views, for tests ----

FLEET_BY_MODEL_SQL = """
SELECT model, count(*) AS n_aircraft FROM aircrafts WHERE manufacturer = 'CESSNA'
GROUP BY model ORDER BY n_aircraft DESC, model ASC NULLS LAST
"""

MANUFACTURER_AIRCRAFT_SQL = """
SELECT manufacturer, model, type, engine_type, tailnum, aircraft_type
FROM aircrafts WHERE manufacturer = 'CESSNA'
"""

AIRCRAFT_MODEL_NORMALIZED_SQL = """
SELECT tailnum, manufacturer, model,
       regexp_extract(replace(model, '-', ''), '.+?[0-9]{2}', 0) AS model_family,
       regexp_extract(model, '[0-9]{3}', 0) AS model_number,
       manufacturer || ' ' || regexp_extract(replace(model, '-', ''), '.+?[0-9]{2}', 0) AS label
FROM aircrafts
"""

MODEL_FAMILY_CATALOG_SQL = """
SELECT manufacturer, regexp_extract(replace(model, '-', ''), '.+?[0-9]{2}', 0) AS model_family,
       count(*) AS n_aircraft, count(DISTINCT model) AS n_models
FROM aircrafts WHERE manufacturer IS NOT NULL AND model IS NOT NULL
GROUP BY 1, 2
"""

MANUFACTURER_SPELLING_VARIANTS_SQL = """
WITH s AS (
  SELECT manufacturer AS spelling, count(*) AS n_aircraft,
         upper(regexp_replace(manufacturer, '^\\s+|\\s+$', '', 'g')) AS canonical
  FROM aircrafts WHERE manufacturer IS NOT NULL GROUP BY 1
)
SELECT canonical, spelling, n_aircraft FROM s
WHERE canonical IN (SELECT canonical FROM s GROUP BY 1 HAVING count(*) >= 2)
"""

DUPLICATE_TAIL_REGISTRATIONS_SQL = """
SELECT tailnum, count(*) AS n_rows, count(DISTINCT model) AS n_models,
       count(DISTINCT manufacturer) AS n_manufacturers
FROM aircrafts GROUP BY tailnum HAVING count(*) >= 2
"""

REGISTRY_HEAD_ROWS_SQL = """
SELECT * FROM aircrafts
ORDER BY tailnum ASC NULLS LAST, type ASC NULLS LAST, manufacturer ASC NULLS LAST,
         issue_date ASC NULLS LAST, model ASC NULLS LAST, status ASC NULLS LAST,
         aircraft_type ASC NULLS LAST, engine_type ASC NULLS LAST, year ASC NULLS LAST
LIMIT 5
"""

REGISTRY_TAIL_ROWS_SQL = """
SELECT * FROM aircrafts
ORDER BY tailnum DESC NULLS FIRST, type DESC NULLS FIRST, manufacturer DESC NULLS FIRST,
         issue_date DESC NULLS FIRST, model DESC NULLS FIRST, status DESC NULLS FIRST,
         aircraft_type DESC NULLS FIRST, engine_type DESC NULLS FIRST, year DESC NULLS FIRST
LIMIT 5
"""

UNFLOWN_AIRCRAFT_SQL = """
SELECT tailnum, manufacturer, model, status FROM aircrafts ac
WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.tail_number = ac.tailnum)
"""

MANUFACTURER_FLEET_SUMMARY_SQL = """
WITH per_tail AS (
  SELECT tail_number, count(*) AS f FROM flights WHERE tail_number IS NOT NULL GROUP BY 1
),
pairs AS (
  SELECT manufacturer, tailnum, count(*) AS n FROM aircrafts GROUP BY 1, 2
)
SELECT p.manufacturer, CAST(sum(p.n) AS BIGINT) AS n_aircraft, count(p.tailnum) AS n_tails,
       count(t.tail_number) AS n_flown_tails, CAST(coalesce(sum(t.f), 0) AS BIGINT) AS n_flights
FROM pairs p LEFT JOIN per_tail t ON t.tail_number = p.tailnum
GROUP BY p.manufacturer
"""


def cached_tables_reuse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the needed columns of flights, airlines and the registry once and
    run several rankings and previews over them; return each query's row
    count.  Every query reads the cached columns, not the source files."""
    from fleetscope.plans.models import top_models_by_flights
    from fleetscope.plans.rankings import airline_top_aircraft, top_aircraft_types_overall
    from fleetscope.sources.cache import CachedTables

    columns = {
        "flights": ("carrier_code", "tail_number"),
        "airlines": ("carrier_code", "name", "country"),
        "aircrafts": None,
    }
    with CachedTables(TableSource(spark, data_dir), columns) as t:
        flights, airlines, aircrafts = t["flights"], t["airlines"], t["aircrafts"]
        results = {
            "airline_top_aircraft": airline_top_aircraft(flights, airlines, aircrafts),
            "top_models_by_flights": top_models_by_flights(flights, aircrafts),
            "top_aircraft_types_overall": top_aircraft_types_overall(flights, aircrafts),
            "fleet_by_model": fleet_by_model(aircrafts),
            "registry_head_rows": registry_head_rows(aircrafts),
            "manufacturer_aircraft": manufacturer_aircraft(aircrafts),
        }
        rows = []
        for name, df in results.items():
            rows.append((name, df.count()))
    return spark.createDataFrame(rows, "query string, n_rows bigint")
