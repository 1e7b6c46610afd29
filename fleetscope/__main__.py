"""Command-line runner: ``python -m fleetscope <job> <tables_dir> [--out PATH]``.

Runs one job over a folder of tables and writes its result as Parquet to
``--out`` (a folder that must not exist yet), or prints the first rows.
``python -m fleetscope --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetscope.sources.tables import EXACT_CSV

_MODULES = (
    "fleetscope.plans.rankings",
    "fleetscope.plans.models",
    "fleetscope.plans.registry",
    "fleetscope.plans.traffic",
    "fleetscope.plans.quality",
    "fleetscope.plans.runmetrics",
    "fleetscope.plans.measured",
    "fleetscope.plans.approx",
    "fleetscope.plans.conformed",
    "fleetscope.plans.aircraft_history",
    "fleetscope.plans.airport_network",
    "fleetscope.plans.forecast",
    "fleetscope.plans.datasets",
    "fleetscope.plans.steps",
    "fleetscope.streaming.jobs",
)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job(spark, tables_dir)`` function of the plan and
    streaming modules, by ``<name>``."""
    jobs = {}
    for module_name in _MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module_name:
                jobs[name.removesuffix("_job")] = fn
    return jobs


def _summary(name: str, fn: Callable) -> str:
    """First line of the job's docstring, or of the query function it runs."""
    doc = inspect.getdoc(fn)
    if not doc:
        query = getattr(sys.modules[fn.__module__], name, None)
        doc = inspect.getdoc(query) if callable(query) else ""
    return " ".join((doc or "").split("\n\n")[0].split())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleetscope", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name, e.g. airline_top_aircraft")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--country", help="country whose airlines are ranked")
    parser.add_argument("--manufacturer", help="manufacturer whose models are ranked")
    parser.add_argument("-k", type=int, help="ranks to return")
    parser.add_argument("--models-k", type=int, help="models to return, where a job also ranks airlines")
    parser.add_argument("--format", dest="fmt", help="csv or parquet (default)")
    parser.add_argument("--prefix", help="read <prefix>_<table> files")
    parser.add_argument("--size", help="read the flights from <table>_<size>")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            print(f"{name}\t{_summary(name, fn)}")
        return 0
    if not args.job or not args.tables_dir:
        parser.error("a job and a tables folder are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    options = {name: getattr(args, name) for name in ("country", "manufacturer", "k", "models_k", "fmt", "prefix")}
    options["tiers"] = {"flights": args.size} if args.size else None
    options = {name: value for name, value in options.items() if value is not None}
    if args.fmt == "csv":
        options["options"] = EXACT_CSV
    accepted = inspect.signature(jobs[args.job]).parameters
    layout = {"fmt", "prefix", "tiers", "options"} if "layout" in accepted else set()
    if unknown := options.keys() - accepted.keys() - layout:
        parser.error(f"{args.job} does not take: {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"fleetscope-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
