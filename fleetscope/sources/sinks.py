"""Writers: text reports on shared storage.

A report has one folder.  Each run writes its lines as a new version there, and
readers see the newest complete version alone, so a rerun replaces what they
read without deleting any file of an earlier run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from fleetscope.session import shared_root
from fleetscope.sources.published import PublishedResult


def write_lines(lines: DataFrame, name: str, order_by: list[str] | list[Column] | None = None) -> DataFrame:
    """Write the first column of ``lines`` as UTF-8 text files, as the newest
    version of the report ``name``; return that version, column ``line``.

    With ``order_by``, rows are range-partitioned and sorted so that reading
    the part files in name order gives the lines in that order.
    """
    out = lines.orderBy(*order_by) if order_by else lines
    report = PublishedResult(lines.sparkSession, f"{shared_root(lines.sparkSession)}/fleetscope/reports/{name}", "text")
    report.publish(out.select(out.columns[0]))
    return report.latest().withColumnRenamed("value", "line")
