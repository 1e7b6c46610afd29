"""Column expressions over flight reports: status, delays and calendar keys.

Time arithmetic works on epoch microseconds, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flight statuses a valid report may carry, after trimming and lower-casing.
VALID_STATUSES = ("landed", "cancelled", "diverted")

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_status(status: Column | str) -> Column:
    """Status with surrounding white space removed and lower-cased."""
    return F.lower(strip_space(status))


def is_status(status: Column | str, value: str) -> Column:
    """True when the cleaned status equals ``value``; false for NULL."""
    return F.coalesce(clean_status(status) == F.lit(value), F.lit(False))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional minutes; NULL if either is NULL."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(_MICROS_PER_MINUTE)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
