"""Column expressions for aircraft model names and display labels.

All are built-in Spark expressions, so they run inside whole-stage codegen.
Apply them to the registry (one row per aircraft) before joining it to
flights, so each regex runs once per aircraft rather than once per flight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shortest prefix made of at least one character followed by two digits.
MODEL_FAMILY_PATTERN = "(?s)^.+?[0-9]{2}"
# First run of three consecutive digits.
MODEL_NUMBER_PATTERN = "[0-9]{3}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def model_family(model: Column | str) -> Column:
    """Family of a model string: hyphens removed, then the shortest prefix of
    one or more characters followed by two digits; '' when there is none,
    NULL when the model is NULL.  '737-7H4' -> '737', 'A320-232' -> 'A32'."""
    return F.regexp_extract(F.regexp_replace(_col(model), "-", ""), MODEL_FAMILY_PATTERN, 0)


def model_number(model: Column | str) -> Column:
    """First three consecutive digits of a model string, hyphens kept;
    '' when there are none, NULL when the model is NULL.  'T210N' -> '210'."""
    return F.regexp_extract(_col(model), MODEL_NUMBER_PATTERN, 0)


def aircraft_label(manufacturer: Column | str, family: Column | str) -> Column:
    """'<manufacturer> <family>', NULL when either part is NULL."""
    return F.concat(_col(manufacturer), F.lit(" "), _col(family))
