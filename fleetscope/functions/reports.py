"""Report lines as column expressions, so reports are written by executors
rather than assembled on the Spark driver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ranking_line(name: Column | str, labels: Column | str) -> Column:
    """'<name> \\t[<label>, <label>, ...]': the name, a space, a tab, then the
    labels in list order inside brackets, written byte for byte."""
    return F.concat(_col(name), F.lit(" \t["), F.array_join(_col(labels), ", "), F.lit("]"))


def model_line(label: str, model: Column | str, count: Column | str) -> Column:
    """'<label> <model>\\t<count>'; a NULL model is written as 'None'."""
    return F.concat(
        F.lit(label + " "),
        F.coalesce(_col(model), F.lit("None")),
        F.lit("\t"),
        _col(count).cast("string"),
    )
