"""Flight-operations queries: volumes, delays, routes, utilisation, fleet
profiles and shares.

Most of these look at each flight's current state, the latest report per
flight_id (one shuffle on flight_id, after projecting the few columns the
query needs).  Everything downstream is a grouped aggregation with map-side
combining, so a hot carrier, origin or tail only grows partial counts.
Flights are reduced to one weighted row per join key before they meet a
dimension, and Spark picks the join from the real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.flight import (
    clean_status,
    is_status,
    minutes_between,
    month_start,
    utc_date,
)
from fleetscope.operators.dedup import latest_per_key
from fleetscope.operators.joins import WEIGHT, weighted
from fleetscope.operators.sequence import with_next
from fleetscope.plans.rankings import registry_types
from fleetscope.sources.tables import TableSource

AGE_YEAR = 2024
ON_TIME_MINUTES = 15
LATE_REPORT_MICROS = 24 * 3600 * 1_000_000
DAY_MICROS = 24 * 3600 * 1_000_000
SHORT_TURNAROUND_MINUTES = 30


def _latest(flights: DataFrame, deduplicated: bool, *cols: str) -> DataFrame:
    """The current report per flight with ``cols``.  With ``deduplicated``,
    ``flights`` already holds one current report per flight (such as the
    flight-state table of ``fleetscope.plans.quality``) and is only projected,
    which saves the shuffle on flight_id."""
    projected = flights.select("flight_id", "reported_at", *cols)
    return projected if deduplicated else latest_per_key(projected)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def route_delay_summary(flights: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per (origin, destination) over current reports: flights, arrivals and
    mean arrival delay in minutes."""
    latest = _latest(
        flights, deduplicated, "origin", "destination", "scheduled_arrival", "actual_arrival"
    )
    return latest.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count("actual_arrival").alias("n_arrived"),
        F.avg(minutes_between("scheduled_arrival", "actual_arrival")).alias("avg_arrival_delay_min"),
    )


def daily_flight_volume(flights: DataFrame) -> DataFrame:
    """Per flight_date: all reports, distinct flights, and flights whose
    current report has that date and is cancelled."""
    volume = flights.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.countDistinct("flight_id").alias("n_flights"),
    )
    cancelled = (
        _latest(flights, False, "flight_date", "status")
        .where(is_status("status", "cancelled"))
        .groupBy("flight_date")
        .agg(F.count(F.lit(1)).alias("n_cancelled"))
    )
    return volume.join(cancelled, "flight_date", "left").select(
        "flight_date", "n_reports", "n_flights", F.coalesce("n_cancelled", F.lit(0)).alias("n_cancelled")
    )


def _known_flag(agg: DataFrame, key: str, dim_values: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name``: ``agg[key]`` equals some value of the one-column
    ``dim_values``.  The dimension's distinct values are broadcast when they
    pass the size check."""
    values = dim_values.toDF("_value").where(F.col("_value").isNotNull()).distinct()
    joined = agg.join(values, F.col(key) == F.col("_value"), "left")
    return joined.withColumn(name, F.col("_value").isNotNull()).drop("_value")


def flights_per_carrier(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per raw carrier_code (NULL a group): reports, distinct flights, and
    whether the code is on the airline list."""
    agg = flights.groupBy("carrier_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("flight_id").alias("n_flights")
    )
    return _known_flag(agg, "carrier_code", airlines.select("carrier_code"), "known")


def flights_per_tail(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Per raw tail_number (NULL a group): reports, distinct flights, first and
    last scheduled departure, and whether the tail is registered."""
    agg = flights.groupBy("tail_number").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("flight_id").alias("n_flights"),
        F.min("scheduled_departure").alias("first_departure"),
        F.max("scheduled_departure").alias("last_departure"),
    )
    return _known_flag(agg, "tail_number", aircrafts.select("tailnum"), "registered")


def airline_fleet_profile(
    flights: DataFrame,
    airlines: DataFrame,
    aircrafts: DataFrame,
) -> DataFrame:
    """Per airline name: its reports, distinct tails, registered tails and
    distinct manufacturers of those tails; names without flights get zeros."""
    names = airlines.where(F.col("name").isNotNull()).select("name").distinct()
    pairs = (
        airlines.where(F.col("name").isNotNull() & F.col("carrier_code").isNotNull())
        .select("name", "carrier_code")
        .distinct()
    )
    fact = weighted(flights.select("carrier_code", "tail_number"), ["carrier_code", "tail_number"])
    per_tail = (
        fact.join(pairs, "carrier_code")
        .groupBy("name", "tail_number")
        .agg(F.sum(WEIGHT).alias("_rows"))
    )
    registered = aircrafts.select(F.col("tailnum").alias("_reg")).where(F.col("_reg").isNotNull()).distinct()
    flagged = per_tail.join(
        registered, F.col("tail_number") == F.col("_reg"), "left"
    )
    profile = flagged.groupBy("name").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count("tail_number").alias("n_tails"),
        F.count("_reg").alias("n_registered_tails"),
    )
    makers = aircrafts.where(F.col("manufacturer").isNotNull()).select("tailnum", "manufacturer").distinct()
    per_maker = (
        per_tail.select("name", "tail_number")
        .join(makers, F.col("tail_number") == F.col("tailnum"))
        .groupBy("name")
        .agg(F.countDistinct("manufacturer").alias("n_manufacturers"))
    )
    # Both per-name results hold at most one row per airline name.
    return (
        names.join(profile, "name", "left")
        .join(per_maker, "name", "left")
        .select(
            "name",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce("n_tails", F.lit(0)).cast("long").alias("n_tails"),
            F.coalesce("n_registered_tails", F.lit(0)).cast("long").alias("n_registered_tails"),
            F.coalesce("n_manufacturers", F.lit(0)).cast("long").alias("n_manufacturers"),
        )
    )


def manufacturer_share_by_country(
    flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame
) -> DataFrame:
    """Per (airline country, manufacturer): flights and share of the country's
    flights; shared codes and repeated tails multiply as in every exact join."""
    dim_a = airlines.where(F.col("country").isNotNull() & F.col("carrier_code").isNotNull()).select(
        "carrier_code", "country"
    )
    dim_r = aircrafts.where(F.col("manufacturer").isNotNull() & F.col("tailnum").isNotNull()).select(
        "tailnum", "manufacturer"
    )
    fact = weighted(flights.select("carrier_code", "tail_number"), ["carrier_code", "tail_number"])
    counts = (
        fact.join(dim_a, "carrier_code")
        .join(dim_r, F.col("tail_number") == F.col("tailnum"))
        .groupBy("country", "manufacturer")
        .agg(F.sum(WEIGHT).cast("long").alias("n_flights"))
    )
    total = F.sum("n_flights").over(Window.partitionBy("country"))
    return counts.withColumn("share", F.col("n_flights") / total)


def engine_type_flight_share(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Per raw engine_type (NULL a group): flights on registered aircraft of
    that class and their share of all matched flights."""
    dim = aircrafts.where(F.col("tailnum").isNotNull()).select("tailnum", "engine_type")
    fact = weighted(flights.select("tail_number"), ["tail_number"])
    counts = (
        fact.join(dim, F.col("tail_number") == F.col("tailnum"))
        .groupBy("engine_type")
        .agg(F.sum(WEIGHT).cast("long").alias("n_flights"))
    )
    # One row per engine class: the total is taken over a handful of rows.
    total = F.sum("n_flights").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n_flights") / total)


def fleet_age_by_carrier(
    flights: DataFrame, aircrafts: DataFrame, age_year: int = AGE_YEAR
) -> DataFrame:
    """Per carrier code: registry rows with a known build year among the tails
    it flew (each once per carrier) and their mean age in ``age_year``."""
    flown = (
        flights.where(F.col("carrier_code").isNotNull() & F.col("tail_number").isNotNull())
        .select("carrier_code", "tail_number")
        .distinct()
    )
    aged = aircrafts.where(F.col("year").isNotNull() & (F.col("year") > 0)).select("tailnum", "year")
    return (
        flown.join(aged, F.col("tail_number") == F.col("tailnum"))
        .groupBy("carrier_code")
        .agg(
            F.count(F.lit(1)).alias("n_aged_aircraft"),
            F.avg(F.lit(age_year) - F.col("year")).alias("avg_age_years"),
        )
    )


def airline_on_time_summary(flights: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per raw carrier_code over current reports: flights, cancellations,
    diversions, arrivals, mean arrival delay and share arriving within
    fifteen minutes of schedule."""
    latest = _latest(
        flights, deduplicated, "carrier_code", "status", "scheduled_arrival", "actual_arrival"
    )
    delay = minutes_between("scheduled_arrival", "actual_arrival")
    status = clean_status("status")
    return latest.groupBy("carrier_code").agg(
        F.count(F.lit(1)).alias("n_flights"),
        _count_if(status == "cancelled").alias("n_cancelled"),
        _count_if(status == "diverted").alias("n_diverted"),
        F.count("actual_arrival").alias("n_arrived"),
        F.avg(delay).alias("avg_arrival_delay_min"),
        F.avg((delay <= F.lit(ON_TIME_MINUTES)).cast("double")).alias("on_time_share"),
    )


def monthly_flights_per_carrier(flights: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per (carrier_code, month of flight_date) over current reports: flights
    and cancellations.  Reports without a carrier are left out."""
    latest = _latest(flights, deduplicated, "carrier_code", "flight_date", "status").where(
        F.col("carrier_code").isNotNull()
    )
    return latest.groupBy("carrier_code", month_start("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        _count_if(is_status("status", "cancelled")).alias("n_cancelled"),
    )


def airport_departures_daily(flights: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per (origin, flight_date) over current reports: scheduled, departed and
    cancelled flights and mean departure delay in minutes."""
    latest = _latest(
        flights,
        deduplicated,
        "origin",
        "flight_date",
        "status",
        "scheduled_departure",
        "actual_departure",
    )
    return latest.groupBy("origin", "flight_date").agg(
        F.count(F.lit(1)).alias("n_scheduled"),
        F.count("actual_departure").alias("n_departed"),
        _count_if(is_status("status", "cancelled")).alias("n_cancelled"),
        F.avg(minutes_between("scheduled_departure", "actual_departure")).alias(
            "avg_departure_delay_min"
        ),
    )


def tail_daily_utilization(flights: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per (tail_number, UTC day of actual departure) over current reports
    that departed and arrived: legs and block minutes."""
    latest = _latest(
        flights, deduplicated, "tail_number", "actual_departure", "actual_arrival"
    ).where(
        F.col("tail_number").isNotNull()
        & F.col("actual_departure").isNotNull()
        & F.col("actual_arrival").isNotNull()
    )
    return latest.groupBy("tail_number", utc_date("actual_departure").alias("day")).agg(
        F.count(F.lit(1)).alias("n_legs"),
        F.sum(minutes_between("actual_departure", "actual_arrival")).alias("block_minutes"),
    )


def cancellation_rate_by_model_family(
    flights: DataFrame,
    aircrafts: DataFrame,
    deduplicated: bool = False,
) -> DataFrame:
    """Per (manufacturer, model_family) over current reports on registered
    aircraft: flights, cancellations and their share."""
    latest = _latest(flights, deduplicated, "tail_number", "status").where(
        F.col("tail_number").isNotNull()
    )
    types = registry_types(aircrafts)
    fact = latest.select(
        "tail_number", is_status("status", "cancelled").cast("long").alias("_cancelled")
    )
    fact = fact.groupBy("tail_number").agg(
        F.count(F.lit(1)).alias(WEIGHT), F.sum("_cancelled").alias("_cancelled")
    )
    return (
        fact.join(types, F.col("tail_number") == F.col("tailnum"))
        .groupBy("manufacturer", "model_family")
        .agg(
            F.sum(WEIGHT).cast("long").alias("n_flights"),
            F.sum("_cancelled").cast("long").alias("n_cancelled"),
        )
        .withColumn("cancel_share", F.col("n_cancelled") / F.col("n_flights"))
    )


def _consecutive_legs(
    flights: DataFrame, deduplicated: bool, *cols: str, carry: tuple[str, ...]
) -> DataFrame:
    """Current legs of each tail with a known departure, each paired with the
    tail's next leg (by actual departure, then flight_id).  Tails are split by
    day of departure, so no task sorts one whole, such as a placeholder tail."""
    legs = _latest(flights, deduplicated, "tail_number", "actual_departure", *cols).where(
        F.col("tail_number").isNotNull() & F.col("actual_departure").isNotNull()
    )
    day = F.floor(F.unix_micros("actual_departure") / F.lit(DAY_MICROS))
    return with_next(legs, "tail_number", ["actual_departure", "flight_id"], carry, day)


def tail_rotation_breaks(flights: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Consecutive legs of one tail (by actual departure, then flight_id)
    where the next leg leaves from somewhere other than the last arrival
    airport; a NULL airport on either side counts as a break."""
    pairs = _consecutive_legs(
        flights, deduplicated, "origin", "destination", carry=("flight_id", "origin")
    )
    same = (
        F.col("destination").isNotNull()
        & F.col("next_origin").isNotNull()
        & (F.col("destination") == F.col("next_origin"))
    )
    return pairs.where(~same).select(
        "tail_number", "flight_id", "destination", "next_flight_id", "next_origin"
    )


def tail_turnaround_by_airport(
    flights: DataFrame, short_minutes: int = SHORT_TURNAROUND_MINUTES, deduplicated: bool = False
) -> DataFrame:
    """Turnarounds per (carrier_code of the arriving leg, airport): consecutive
    legs of one tail where the next leg departs from the airport the first
    arrived at, with both times known.  Reports the number of turnarounds,
    the mean minutes from arrival to the next departure, and the share
    shorter than ``short_minutes``."""
    pairs = _consecutive_legs(
        flights,
        deduplicated,
        "carrier_code",
        "origin",
        "destination",
        "actual_arrival",
        carry=("origin", "actual_departure"),
    ).where(
        (F.col("destination") == F.col("next_origin"))
        & F.col("actual_arrival").isNotNull()
        & F.col("carrier_code").isNotNull()
    )
    turn = minutes_between("actual_arrival", "next_actual_departure")
    return pairs.groupBy("carrier_code", F.col("destination").alias("airport")).agg(
        F.count(F.lit(1)).alias("n_turnarounds"),
        F.avg(turn).alias("avg_turnaround_min"),
        F.avg((turn < F.lit(short_minutes)).cast("double")).alias("short_share"),
    )


def delay_propagation_by_airport(
    flights: DataFrame,
    late_minutes: int = ON_TIME_MINUTES,
    deduplicated: bool = False,
) -> DataFrame:
    """Per (airport, day of the outbound leg's flight_date): connections of
    one tail (its next leg departs from the airport the last leg arrived
    at, with the inbound arrival and outbound departure known), the mean
    inbound arrival delay, the mean outbound departure delay, and the share
    of connections where both are later than ``late_minutes``."""
    pairs = _consecutive_legs(
        flights,
        deduplicated,
        "origin",
        "destination",
        "flight_date",
        "scheduled_departure",
        "scheduled_arrival",
        "actual_arrival",
        carry=("origin", "flight_date", "scheduled_departure", "actual_departure"),
    ).where(
        (F.col("destination") == F.col("next_origin")) & F.col("actual_arrival").isNotNull()
    )
    inbound = minutes_between("scheduled_arrival", "actual_arrival")
    outbound = minutes_between("next_scheduled_departure", "next_actual_departure")
    both_late = (inbound > F.lit(late_minutes)) & (outbound > F.lit(late_minutes))
    return pairs.groupBy(
        F.col("next_origin").alias("airport"), F.col("next_flight_date").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("n_connections"),
        F.avg(inbound).alias("avg_inbound_delay_min"),
        F.avg(outbound).alias("avg_outbound_delay_min"),
        F.avg(both_late.cast("double")).alias("propagated_share"),
    )


def schedule_padding_by_route(flights: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per (carrier_code, origin, destination) over current reports that
    departed and arrived: flights, mean scheduled and actual block minutes,
    mean padding (scheduled minus actual block) and the share of flights
    whose actual block was longer than scheduled.  Reports without a carrier
    are left out."""
    legs = _latest(
        flights,
        deduplicated,
        "carrier_code",
        "origin",
        "destination",
        "scheduled_departure",
        "scheduled_arrival",
        "actual_departure",
        "actual_arrival",
    ).where(
        F.col("carrier_code").isNotNull()
        & F.col("actual_departure").isNotNull()
        & F.col("actual_arrival").isNotNull()
    )
    planned = minutes_between("scheduled_departure", "scheduled_arrival")
    flown = minutes_between("actual_departure", "actual_arrival")
    return legs.groupBy("carrier_code", "origin", "destination").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg(planned).alias("avg_scheduled_block_min"),
        F.avg(flown).alias("avg_actual_block_min"),
        F.avg(planned - flown).alias("avg_padding_min"),
        F.avg((flown > planned).cast("double")).alias("overrun_share"),
    )


def country_flight_volume(airlines: DataFrame, flights: DataFrame) -> DataFrame:
    """Per airline country: its airline rows and the flight reports carrying
    any of its codes (each report once per country)."""
    countries = airlines.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("n_airlines")
    )
    codes = (
        airlines.where(F.col("country").isNotNull() & F.col("carrier_code").isNotNull())
        .select("country", "carrier_code")
        .distinct()
    )
    per_code = flights.where(F.col("carrier_code").isNotNull()).groupBy("carrier_code").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_country = (
        per_code.join(codes, "carrier_code")
        .groupBy("country")
        .agg(F.sum("_rows").alias("_rows"))
    )
    return countries.join(per_country, "country", "left").select(
        "country", "n_airlines", F.coalesce("_rows", F.lit(0)).cast("long").alias("n_rows")
    )


def busiest_routes(flights: DataFrame, k: int = 20, deduplicated: bool = False) -> DataFrame:
    """The ``k`` (origin, destination) pairs with the most current flights,
    ties broken by origin then destination, NULLs last."""
    latest = _latest(flights, deduplicated, "origin", "destination")
    return (
        latest.groupBy("origin", "destination")
        .agg(F.count(F.lit(1)).alias("n_flights"))
        .orderBy(
            F.col("n_flights").desc(),
            F.col("origin").asc_nulls_last(),
            F.col("destination").asc_nulls_last(),
        )
        .limit(k)
    )


def late_report_share(flights: DataFrame) -> DataFrame:
    """Per month of flight_date over all reports: reports, reports arriving
    more than 24 hours after the scheduled arrival, and their share."""
    late = (F.unix_micros("reported_at") - F.unix_micros("scheduled_arrival")) > F.lit(
        LATE_REPORT_MICROS
    )
    return (
        flights.groupBy(month_start("flight_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rows"), _count_if(late).alias("n_late"))
        .withColumn("share_late", F.col("n_late") / F.col("n_rows"))
    )


def carrier_delay_ranking(flights: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Carriers ranked by mean arrival delay over current reports that
    arrived, least delayed first; ties share a rank (1 + carriers with a
    smaller mean).  One row per non-NULL carrier code; the ranking window
    sees one row per carrier."""
    latest = _latest(flights, deduplicated, "carrier_code", "scheduled_arrival", "actual_arrival").where(
        F.col("carrier_code").isNotNull() & F.col("actual_arrival").isNotNull()
    )
    per_carrier = latest.groupBy("carrier_code").agg(
        F.count(F.lit(1)).alias("n_arrived"),
        F.avg(minutes_between("scheduled_arrival", "actual_arrival")).alias("avg_arrival_delay_min"),
    )
    w = Window.orderBy(F.col("avg_arrival_delay_min").asc())
    return per_carrier.withColumn("rank", F.rank().over(w).cast("int"))


def route_distance_conflicts(flights: DataFrame) -> DataFrame:
    """Routes whose reports disagree on the flown distance: per (origin,
    destination) with two or more distinct positive distances, the number of
    distinct distances, the smallest and largest, and the reports."""
    positive = F.when(F.col("distance") > 0, F.col("distance"))
    return (
        flights.groupBy("origin", "destination")
        .agg(
            F.countDistinct(positive).alias("n_distances"),
            F.min(positive).alias("min_distance"),
            F.max(positive).alias("max_distance"),
            F.count(F.lit(1)).alias("n_reports"),
        )
        .where(F.col("n_distances") >= 2)
    )


def model_family_delay(
    flights: DataFrame,
    aircrafts: DataFrame,
    deduplicated: bool = False,
) -> DataFrame:
    """Per (manufacturer, model_family) over current reports that arrived on
    registered aircraft: arrivals, mean arrival delay and the share arriving
    more than fifteen minutes late.  Each matching registry row counts."""
    latest = _latest(flights, deduplicated, "tail_number", "scheduled_arrival", "actual_arrival").where(
        F.col("tail_number").isNotNull() & F.col("actual_arrival").isNotNull()
    )
    delayed = latest.select(
        "tail_number", minutes_between("scheduled_arrival", "actual_arrival").alias("_delay")
    )
    types = registry_types(aircrafts)
    return (
        delayed.join(types, F.col("tail_number") == F.col("tailnum"))
        .groupBy("manufacturer", "model_family")
        .agg(
            F.count(F.lit(1)).alias("n_arrived"),
            F.avg("_delay").alias("avg_arrival_delay_min"),
            F.avg((F.col("_delay") > F.lit(ON_TIME_MINUTES)).cast("double")).alias("late_share"),
        )
    )


# Jobs over a folder of tables ------------------------------------------------


def _flights(spark, data_dir, *cols):
    return TableSource(spark, data_dir).table("flights", *cols)


_LATEST_KEYS = ("flight_id", "reported_at")


def route_delay_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delay_summary(
        _flights(spark, data_dir, *_LATEST_KEYS, "origin", "destination", "scheduled_arrival", "actual_arrival")
    )


def daily_flight_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_flight_volume(_flights(spark, data_dir, *_LATEST_KEYS, "flight_date", "status"))


def flights_per_carrier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = TableSource(spark, data_dir)
    return flights_per_carrier(
        src.table("flights", "carrier_code", "flight_id"), src.table("airlines", "carrier_code")
    )


def flights_per_tail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = TableSource(spark, data_dir)
    return flights_per_tail(
        src.table("flights", "tail_number", "flight_id", "scheduled_departure"),
        src.table("aircrafts", "tailnum"),
    )


def airline_fleet_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = TableSource(spark, data_dir)
    return airline_fleet_profile(
        src.table("flights", "carrier_code", "tail_number"),
        src.table("airlines", "carrier_code", "name"),
        src.table("aircrafts", "tailnum", "manufacturer"),
    )


def manufacturer_share_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = TableSource(spark, data_dir)
    return manufacturer_share_by_country(
        src.table("flights", "carrier_code", "tail_number"),
        src.table("airlines", "carrier_code", "country"),
        src.table("aircrafts", "tailnum", "manufacturer"),
    )


def engine_type_flight_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = TableSource(spark, data_dir)
    return engine_type_flight_share(
        src.table("flights", "tail_number"), src.table("aircrafts", "tailnum", "engine_type")
    )


def fleet_age_by_carrier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = TableSource(spark, data_dir)
    return fleet_age_by_carrier(
        src.table("flights", "carrier_code", "tail_number"), src.table("aircrafts", "tailnum", "year")
    )


def airline_on_time_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_on_time_summary(
        _flights(spark, data_dir, *_LATEST_KEYS, "carrier_code", "status", "scheduled_arrival", "actual_arrival")
    )


def monthly_flights_per_carrier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_flights_per_carrier(
        _flights(spark, data_dir, *_LATEST_KEYS, "carrier_code", "flight_date", "status")
    )


def airport_departures_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_departures_daily(
        _flights(
            spark, data_dir, *_LATEST_KEYS, "origin", "flight_date", "status",
            "scheduled_departure", "actual_departure",
        )
    )


def tail_daily_utilization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tail_daily_utilization(
        _flights(spark, data_dir, *_LATEST_KEYS, "tail_number", "actual_departure", "actual_arrival")
    )


def cancellation_rate_by_model_family_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = TableSource(spark, data_dir)
    return cancellation_rate_by_model_family(
        src.table("flights", *_LATEST_KEYS, "tail_number", "status"),
        src.table("aircrafts", "tailnum", "manufacturer", "model"),
    )


def tail_rotation_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tail_rotation_breaks(
        _flights(spark, data_dir, *_LATEST_KEYS, "tail_number", "actual_departure", "origin", "destination")
    )


def tail_turnaround_by_airport_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tail_turnaround_by_airport(
        _flights(
            spark, data_dir, *_LATEST_KEYS, "tail_number", "carrier_code", "actual_departure",
            "actual_arrival", "origin", "destination",
        )
    )


def delay_propagation_by_airport_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_propagation_by_airport(
        _flights(
            spark, data_dir, *_LATEST_KEYS, "tail_number", "actual_departure", "origin",
            "destination", "flight_date", "scheduled_departure", "scheduled_arrival",
            "actual_arrival",
        )
    )


def schedule_padding_by_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule_padding_by_route(
        _flights(
            spark, data_dir, *_LATEST_KEYS, "carrier_code", "origin", "destination",
            "scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival",
        )
    )


def country_flight_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = TableSource(spark, data_dir)
    return country_flight_volume(
        src.table("airlines", "carrier_code", "country"), src.table("flights", "carrier_code")
    )


def busiest_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_routes(_flights(spark, data_dir, *_LATEST_KEYS, "origin", "destination"))


def late_report_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_report_share(_flights(spark, data_dir, "flight_date", "reported_at", "scheduled_arrival"))


def carrier_delay_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_delay_ranking(
        _flights(spark, data_dir, *_LATEST_KEYS, "carrier_code", "scheduled_arrival", "actual_arrival")
    )


def route_distance_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_distance_conflicts(_flights(spark, data_dir, "origin", "destination", "distance"))


def model_family_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = TableSource(spark, data_dir)
    return model_family_delay(
        src.table("flights", *_LATEST_KEYS, "tail_number", "scheduled_arrival", "actual_arrival"),
        src.table("aircrafts", "tailnum", "manufacturer", "model"),
    )


# The same results stated in DuckDB SQL over the tables as views, for tests ----

_LATEST = """latest AS (
  SELECT * FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
)"""

_MIN = "60000000.0"

ROUTE_DELAY_SUMMARY_SQL = f"""
WITH {_LATEST}
SELECT origin, destination, count(*) AS n_flights, count(actual_arrival) AS n_arrived,
       avg((epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / {_MIN}) AS avg_arrival_delay_min
FROM latest GROUP BY 1, 2
"""

DAILY_FLIGHT_VOLUME_SQL = f"""
WITH {_LATEST},
  c AS (
    SELECT flight_date, count(*) AS n FROM latest
    WHERE lower(trim(status, ' \t\n\r')) = 'cancelled' GROUP BY 1
  )
SELECT f.flight_date, count(*) AS n_reports, count(DISTINCT f.flight_id) AS n_flights,
       coalesce(any_value(c.n), 0) AS n_cancelled
FROM flights f LEFT JOIN c ON c.flight_date = f.flight_date
GROUP BY f.flight_date
"""

FLIGHTS_PER_CARRIER_SQL = """
SELECT carrier_code, count(*) AS n_rows, count(DISTINCT flight_id) AS n_flights,
       coalesce(carrier_code IN (SELECT carrier_code FROM airlines WHERE carrier_code IS NOT NULL), false) AS known
FROM flights GROUP BY carrier_code
"""

FLIGHTS_PER_TAIL_SQL = """
SELECT tail_number, count(*) AS n_rows, count(DISTINCT flight_id) AS n_flights,
       min(scheduled_departure) AS first_departure, max(scheduled_departure) AS last_departure,
       coalesce(tail_number IN (SELECT tailnum FROM aircrafts WHERE tailnum IS NOT NULL), false) AS registered
FROM flights GROUP BY tail_number
"""

AIRLINE_FLEET_PROFILE_SQL = """
WITH pairs AS (
  SELECT DISTINCT name, carrier_code FROM airlines WHERE name IS NOT NULL AND carrier_code IS NOT NULL
),
rows_ AS (
  SELECT p.name, f.tail_number FROM pairs p JOIN flights f ON f.carrier_code = p.carrier_code
),
prof AS (
  SELECT name, count(*) AS n_rows, count(DISTINCT tail_number) AS n_tails,
         count(DISTINCT CASE WHEN tail_number IN (SELECT tailnum FROM aircrafts) THEN tail_number END)
           AS n_registered_tails
  FROM rows_ GROUP BY name
),
mk AS (
  SELECT r.name, count(DISTINCT a.manufacturer) AS n_manufacturers
  FROM (SELECT DISTINCT name, tail_number FROM rows_) r
  JOIN aircrafts a ON a.tailnum = r.tail_number GROUP BY r.name
)
SELECT n.name, coalesce(prof.n_rows, 0) AS n_rows, coalesce(prof.n_tails, 0) AS n_tails,
       coalesce(prof.n_registered_tails, 0) AS n_registered_tails,
       coalesce(mk.n_manufacturers, 0) AS n_manufacturers
FROM (SELECT DISTINCT name FROM airlines WHERE name IS NOT NULL) n
LEFT JOIN prof ON prof.name = n.name LEFT JOIN mk ON mk.name = n.name
"""

MANUFACTURER_SHARE_BY_COUNTRY_SQL = """
WITH c AS (
  SELECT al.country, ac.manufacturer, count(*) AS n_flights
  FROM airlines al JOIN flights f ON f.carrier_code = al.carrier_code
  JOIN aircrafts ac ON ac.tailnum = f.tail_number
  WHERE al.country IS NOT NULL AND ac.manufacturer IS NOT NULL
  GROUP BY 1, 2
)
SELECT country, manufacturer, n_flights,
       n_flights / sum(n_flights) OVER (PARTITION BY country) AS share
FROM c
"""

ENGINE_TYPE_FLIGHT_SHARE_SQL = """
WITH c AS (
  SELECT ac.engine_type, count(*) AS n_flights
  FROM flights f JOIN aircrafts ac ON ac.tailnum = f.tail_number GROUP BY 1
)
SELECT engine_type, n_flights, n_flights / sum(n_flights) OVER () AS share FROM c
"""

FLEET_AGE_BY_CARRIER_SQL = """
WITH flown AS (
  SELECT DISTINCT carrier_code, tail_number FROM flights
  WHERE carrier_code IS NOT NULL AND tail_number IS NOT NULL
)
SELECT fl.carrier_code, count(*) AS n_aged_aircraft, avg(2024 - ac.year) AS avg_age_years
FROM flown fl JOIN aircrafts ac ON ac.tailnum = fl.tail_number
WHERE ac.year IS NOT NULL AND ac.year > 0
GROUP BY 1
"""

AIRLINE_ON_TIME_SUMMARY_SQL = f"""
WITH {_LATEST},
  d AS (
    SELECT carrier_code, lower(trim(status, ' \t\n\r')) AS st, actual_arrival,
           (epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / {_MIN} AS delay
    FROM latest
  )
SELECT carrier_code, count(*) AS n_flights,
       count(*) FILTER (WHERE st = 'cancelled') AS n_cancelled,
       count(*) FILTER (WHERE st = 'diverted') AS n_diverted,
       count(actual_arrival) AS n_arrived,
       avg(delay) AS avg_arrival_delay_min,
       avg(CASE WHEN delay <= 15 THEN 1.0 WHEN delay IS NOT NULL THEN 0.0 END) AS on_time_share
FROM d GROUP BY carrier_code
"""

MONTHLY_FLIGHTS_PER_CARRIER_SQL = f"""
WITH {_LATEST}
SELECT carrier_code, CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS n_flights,
       count(*) FILTER (WHERE lower(trim(status, ' \t\n\r')) = 'cancelled') AS n_cancelled
FROM latest WHERE carrier_code IS NOT NULL GROUP BY 1, 2
"""

AIRPORT_DEPARTURES_DAILY_SQL = f"""
WITH {_LATEST}
SELECT origin, flight_date, count(*) AS n_scheduled, count(actual_departure) AS n_departed,
       count(*) FILTER (WHERE lower(trim(status, ' \t\n\r')) = 'cancelled') AS n_cancelled,
       avg((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / {_MIN}) AS avg_departure_delay_min
FROM latest GROUP BY 1, 2
"""

TAIL_DAILY_UTILIZATION_SQL = f"""
WITH {_LATEST}
SELECT tail_number, CAST(timezone('UTC', actual_departure) AS DATE) AS day, count(*) AS n_legs,
       sum((epoch_us(actual_arrival) - epoch_us(actual_departure)) / {_MIN}) AS block_minutes
FROM latest
WHERE tail_number IS NOT NULL AND actual_departure IS NOT NULL AND actual_arrival IS NOT NULL
GROUP BY 1, 2
"""

CANCELLATION_RATE_BY_MODEL_FAMILY_SQL = f"""
WITH {_LATEST},
  t AS (
    SELECT tailnum, manufacturer, regexp_extract(replace(model, '-', ''), '.+?[0-9]{{2}}', 0) AS model_family
    FROM aircrafts WHERE manufacturer IS NOT NULL AND model IS NOT NULL
  )
SELECT t.manufacturer, t.model_family, count(*) AS n_flights,
       count(*) FILTER (WHERE lower(trim(l.status, ' \t\n\r')) = 'cancelled') AS n_cancelled,
       (count(*) FILTER (WHERE lower(trim(l.status, ' \t\n\r')) = 'cancelled')) / count(*) AS cancel_share
FROM latest l JOIN t ON t.tailnum = l.tail_number
GROUP BY 1, 2
"""

TAIL_ROTATION_BREAKS_SQL = f"""
WITH {_LATEST},
  legs AS (
    SELECT tail_number, flight_id, destination,
           lead(flight_id) OVER w AS next_flight_id, lead(origin) OVER w AS next_origin
    FROM latest
    WHERE tail_number IS NOT NULL AND actual_departure IS NOT NULL
    WINDOW w AS (PARTITION BY tail_number ORDER BY actual_departure, flight_id)
  )
SELECT tail_number, flight_id, destination, next_flight_id, next_origin FROM legs
WHERE next_flight_id IS NOT NULL
  AND (destination IS NULL OR next_origin IS NULL OR destination <> next_origin)
"""

COUNTRY_FLIGHT_VOLUME_SQL = """
WITH codes AS (
  SELECT DISTINCT country, carrier_code FROM airlines
  WHERE country IS NOT NULL AND carrier_code IS NOT NULL
),
per_country AS (
  SELECT c.country, count(*) AS n FROM codes c JOIN flights f ON f.carrier_code = c.carrier_code
  GROUP BY 1
)
SELECT a.country, count(*) AS n_airlines, coalesce(any_value(p.n), 0) AS n_rows
FROM airlines a LEFT JOIN per_country p ON p.country = a.country
WHERE a.country IS NOT NULL GROUP BY a.country
"""

BUSIEST_ROUTES_SQL = f"""
WITH {_LATEST}
SELECT origin, destination, count(*) AS n_flights FROM latest GROUP BY 1, 2
ORDER BY n_flights DESC, origin ASC NULLS LAST, destination ASC NULLS LAST
LIMIT 20
"""

LATE_REPORT_SHARE_SQL = """
SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(reported_at) - epoch_us(scheduled_arrival) > 86400000000) AS n_late,
       (count(*) FILTER (WHERE epoch_us(reported_at) - epoch_us(scheduled_arrival) > 86400000000)) / count(*)
         AS share_late
FROM flights GROUP BY 1
"""

CARRIER_DELAY_RANKING_SQL = f"""
WITH {_LATEST},
  c AS (
    SELECT carrier_code, count(*) AS n_arrived,
           avg((epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / {_MIN}) AS avg_arrival_delay_min
    FROM latest WHERE carrier_code IS NOT NULL AND actual_arrival IS NOT NULL GROUP BY 1
  )
SELECT carrier_code, n_arrived, avg_arrival_delay_min,
       CAST(rank() OVER (ORDER BY avg_arrival_delay_min) AS INTEGER) AS rank
FROM c
"""

ROUTE_DISTANCE_CONFLICTS_SQL = """
SELECT origin, destination,
       count(DISTINCT CASE WHEN distance > 0 THEN distance END) AS n_distances,
       min(CASE WHEN distance > 0 THEN distance END) AS min_distance,
       max(CASE WHEN distance > 0 THEN distance END) AS max_distance,
       count(*) AS n_reports
FROM flights GROUP BY 1, 2
HAVING count(DISTINCT CASE WHEN distance > 0 THEN distance END) >= 2
"""

MODEL_FAMILY_DELAY_SQL = f"""
WITH {_LATEST},
  t AS (
    SELECT tailnum, manufacturer, regexp_extract(replace(model, '-', ''), '.+?[0-9]{{2}}', 0) AS model_family
    FROM aircrafts WHERE manufacturer IS NOT NULL AND model IS NOT NULL
  ),
  d AS (
    SELECT tail_number, (epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / {_MIN} AS delay
    FROM latest WHERE tail_number IS NOT NULL AND actual_arrival IS NOT NULL
  )
SELECT t.manufacturer, t.model_family, count(*) AS n_arrived, avg(d.delay) AS avg_arrival_delay_min,
       avg(CASE WHEN d.delay > 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM d JOIN t ON t.tailnum = d.tail_number
GROUP BY 1, 2
"""

TAIL_TURNAROUND_BY_AIRPORT_SQL = f"""
WITH {_LATEST},
  legs AS (
    SELECT carrier_code, destination, actual_arrival,
           lead(origin) OVER w AS next_origin, lead(actual_departure) OVER w AS next_departure
    FROM latest
    WHERE tail_number IS NOT NULL AND actual_departure IS NOT NULL
    WINDOW w AS (PARTITION BY tail_number ORDER BY actual_departure, flight_id)
  ),
  t AS (
    SELECT carrier_code, destination AS airport,
           (epoch_us(next_departure) - epoch_us(actual_arrival)) / {_MIN} AS turn
    FROM legs
    WHERE next_origin IS NOT NULL AND destination = next_origin
      AND actual_arrival IS NOT NULL AND carrier_code IS NOT NULL
  )
SELECT carrier_code, airport, count(*) AS n_turnarounds, avg(turn) AS avg_turnaround_min,
       avg(CASE WHEN turn < 30 THEN 1.0 ELSE 0.0 END) AS short_share
FROM t GROUP BY 1, 2
"""

DELAY_PROPAGATION_BY_AIRPORT_SQL = f"""
WITH {_LATEST},
  legs AS (
    SELECT destination, scheduled_arrival, actual_arrival,
           lead(origin) OVER w AS next_origin, lead(flight_date) OVER w AS next_date,
           lead(scheduled_departure) OVER w AS next_sched, lead(actual_departure) OVER w AS next_dep
    FROM latest
    WHERE tail_number IS NOT NULL AND actual_departure IS NOT NULL
    WINDOW w AS (PARTITION BY tail_number ORDER BY actual_departure, flight_id)
  ),
  c AS (
    SELECT next_origin AS airport, next_date AS day,
           (epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / {_MIN} AS inbound,
           (epoch_us(next_dep) - epoch_us(next_sched)) / {_MIN} AS outbound
    FROM legs
    WHERE next_origin IS NOT NULL AND destination = next_origin AND actual_arrival IS NOT NULL
  )
SELECT airport, day, count(*) AS n_connections, avg(inbound) AS avg_inbound_delay_min,
       avg(outbound) AS avg_outbound_delay_min,
       avg(CASE WHEN inbound > 15 AND outbound > 15 THEN 1.0 ELSE 0.0 END) AS propagated_share
FROM c GROUP BY 1, 2
"""

SCHEDULE_PADDING_BY_ROUTE_SQL = f"""
WITH {_LATEST},
  b AS (
    SELECT carrier_code, origin, destination,
           (epoch_us(scheduled_arrival) - epoch_us(scheduled_departure)) / {_MIN} AS planned,
           (epoch_us(actual_arrival) - epoch_us(actual_departure)) / {_MIN} AS flown
    FROM latest
    WHERE carrier_code IS NOT NULL AND actual_departure IS NOT NULL AND actual_arrival IS NOT NULL
  )
SELECT carrier_code, origin, destination, count(*) AS n_flights,
       avg(planned) AS avg_scheduled_block_min, avg(flown) AS avg_actual_block_min,
       avg(planned - flown) AS avg_padding_min,
       avg(CASE WHEN flown > planned THEN 1.0 ELSE 0.0 END) AS overrun_share
FROM b GROUP BY 1, 2, 3
"""
