"""Table schemas, loading, header cleaning and column checks.

Tables are read by column name.  Column names are cleaned of leading and
trailing spaces and tabs (values are never touched), required columns are
checked against the declared types before any row is read, and only the
columns a query needs are selected, so Parquet scans prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("carrier_code", T.StringType()),
        T.StructField("flight_number", T.IntegerType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("tail_number", T.StringType()),
        T.StructField("scheduled_departure", T.TimestampType()),
        T.StructField("scheduled_arrival", T.TimestampType()),
        T.StructField("actual_departure", T.TimestampType()),
        T.StructField("actual_arrival", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("distance", T.IntegerType()),
        T.StructField("remarks", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

AIRLINES_SCHEMA = T.StructType(
    [
        T.StructField("carrier_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

AIRCRAFTS_SCHEMA = T.StructType(
    [
        T.StructField("tailnum", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("issue_date", T.DateType()),
        T.StructField("model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("aircraft_type", T.StringType()),
        T.StructField("engine_type", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)

AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField("airport_code", T.StringType()),
        T.StructField("airport_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

AIRPORT_TIME_ZONES_SCHEMA = T.StructType(
    [T.StructField("airport_code", T.StringType()), T.StructField("time_zone", T.StringType())]
)

REGISTRATION_PERIODS_SCHEMA = T.StructType(
    [
        T.StructField("tailnum", T.StringType()),
        T.StructField("registered_on", T.DateType()),
        T.StructField("deregistered_on", T.DateType()),
    ]
)

LISTENER_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("event_json", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "flights": FLIGHTS_SCHEMA,
    "airlines": AIRLINES_SCHEMA,
    "aircrafts": AIRCRAFTS_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "airport_time_zones": AIRPORT_TIME_ZONES_SCHEMA,
    "registration_periods": REGISTRATION_PERIODS_SCHEMA,
    "listener_events": LISTENER_EVENTS_SCHEMA,
}


#: Reader options for CSV that keeps every value as it is: quotes are doubled
#: inside quoted values, which may hold line breaks, and only an empty field
#: without quotes is NULL (any other mark for NULL would also hit real values,
#: so the one set here is a character that text doesn't contain).
EXACT_CSV = {"multiLine": "true", "escape": '"', "nullValue": "\u0000"}


class SchemaMismatchError(ValueError):
    """A table lacks a required column or holds it with another type."""


def clean_name(name: str) -> str:
    """Column name without leading or trailing spaces and tabs."""
    return name.strip(" \t")


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip spaces and tabs around every column name; values stay as they are."""
    names = [clean_name(n) for n in df.columns]
    if names == df.columns:
        return df
    return df.toDF(*names)


def check_columns(
    df: DataFrame, table: str, columns: list[str] | tuple[str, ...], check_types: bool = True
) -> None:
    """Raise if a required column is missing or, for a known table, mistyped.

    Only the schema is consulted, so nothing is read from the data.  The error
    names every offending column of the table.
    """
    declared = SCHEMAS.get(table)
    present = {clean_name(f.name): f.dataType for f in df.schema.fields}
    problems = []
    for column in columns:
        if column not in present:
            problems.append(f"{table}.{column} is missing")
        elif check_types and declared is not None and column in declared.names:
            want = declared[column].dataType
            if present[column] != want:
                problems.append(
                    f"{table}.{column} is {present[column].simpleString()}, "
                    f"expected {want.simpleString()}"
                )
    if problems:
        raise SchemaMismatchError("; ".join(problems))


def select_columns(
    df: DataFrame, table: str, columns: list[str] | tuple[str, ...], check_types: bool = True
) -> DataFrame:
    """Clean the header, check the required columns, keep only those columns."""
    df = trim_column_names(df)
    check_columns(df, table, columns, check_types)
    return df.select(*columns)


def conform(df: DataFrame, table: str, from_text: bool = False) -> DataFrame:
    """All declared columns of ``table``, in declared order and type.

    With ``from_text`` (for CSV, which has no types) text columns are cast to
    their declared type; any other mismatch fails.  Extra columns are dropped.
    """
    df = trim_column_names(df)
    schema = SCHEMAS[table]
    present = {f.name: f.dataType for f in df.schema.fields}
    problems, cols = [], []
    for field in schema.fields:
        have = present.get(field.name)
        if have is None:
            problems.append(f"{table}.{field.name} is missing")
        elif have == field.dataType:
            cols.append(df[field.name])
        elif from_text and isinstance(have, T.StringType):
            cols.append(df[field.name].cast(field.dataType).alias(field.name))
        else:
            problems.append(
                f"{table}.{field.name} is {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError("; ".join(problems))
    return df.select(*cols)


class TableSource:
    """Named tables under one root folder, in Parquet (default) or CSV.

    ``root`` is any Hadoop-compatible folder; table ``t`` lives at
    ``{root}/{t}.parquet`` (or ``.csv``), or at ``{root}/{t}_{tier}.parquet``
    when ``tiers`` picks a size tier for it.  With a ``prefix`` every file name
    starts with ``{prefix}_``.  ``options`` pass reader options, for example a
    CSV delimiter, or :data:`EXACT_CSV` to keep NULL apart from empty strings
    and line breaks inside values (such files are not split, so store large
    tables as many of them).  CSV is read with a header and, unless
    ``infer_schema`` is set, as text so that no extra inference pass over the
    data runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        infer_schema: bool = False,
        tiers: dict[str, str] | None = None,
        options: dict[str, str] | None = None,
        prefix: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.infer_schema = infer_schema
        self.tiers = tiers or {}
        self.options = options or {}
        self.prefix = prefix

    def path(self, table: str) -> str:
        """``{root}/{table}.{fmt}``, or ``{root}/{table}_{tier}.{fmt}`` for a
        table that comes in size tiers (such as ``flights`` in small, medium
        and large) when a tier is chosen for it, led by the prefix if any."""
        name = "_".join(part for part in (self.prefix, table, self.tiers.get(table)) if part)
        return f"{self.root}/{name}.{self.fmt}"

    def read(self, table: str) -> DataFrame:
        """The whole table with cleaned column names."""
        if self.fmt == "csv":
            df = self.spark.read.options(**self.options).csv(
                self.path(table), header=True, inferSchema=self.infer_schema
            )
        else:
            df = self.spark.read.format(self.fmt).options(**self.options).load(self.path(table))
        return trim_column_names(df)

    def table(self, table: str, *columns: str) -> DataFrame:
        """Only ``columns`` of ``table``, checked by name and type.

        Text columns of a CSV table are cast to their declared types.
        """
        df = self.read(table)
        if self.fmt == "csv" and table in SCHEMAS:
            check_columns(df, table, columns, check_types=False)
            declared = SCHEMAS[table]
            return df.select(
                *[
                    df[c].cast(declared[c].dataType).alias(c) if c in declared.names else df[c]
                    for c in columns
                ]
            )
        return select_columns(df, table, columns)

    def full(self, table: str) -> DataFrame:
        """Every declared column of ``table``, in declared order and type."""
        return conform(self.read(table), table, from_text=self.fmt == "csv")
