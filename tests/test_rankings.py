import pytest

from fleetscope.plans import rankings
from tests.oracle import assert_matches_sql

CASES = [
    (rankings.airline_top_aircraft_job, rankings.AIRLINE_TOP_AIRCRAFT_SQL),
    (rankings.airline_top_aircraft_all_countries_job, rankings.AIRLINE_TOP_AIRCRAFT_ALL_COUNTRIES_SQL),
    (rankings.airline_aircraft_ranking_full_job, rankings.AIRLINE_AIRCRAFT_RANKING_FULL_SQL),
    (rankings.airline_top_aircraft_by_code_job, rankings.AIRLINE_TOP_AIRCRAFT_BY_CODE_SQL),
    (rankings.top_aircraft_types_overall_job, rankings.TOP_AIRCRAFT_TYPES_OVERALL_SQL),
    (rankings.route_top_aircraft_job, rankings.ROUTE_TOP_AIRCRAFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_ranking_matches_sql(spark, request, job, sql, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), sql, d)


def test_report_lines_are_ordered_and_exact(spark, medium_dir):
    import glob
    import os

    from fleetscope.plans.rankings import AIRLINE_TOP_AIRCRAFT_REPORT_SQL

    df = rankings.airline_top_aircraft_report_job(spark, medium_dir)
    assert_matches_sql(df, AIRLINE_TOP_AIRCRAFT_REPORT_SQL, medium_dir)
    folder = df.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    text = ""
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            text += fh.read()
    lines = text.split("\n")[:-1]
    names = [line.split(" \t[")[0] for line in lines]
    assert names == sorted(names, key=lambda s: s.encode("utf-8"))
    assert all(" \t[" in line and line.endswith("]") for line in lines)


def test_a_report_replaces_that_of_the_last_run(spark):
    from fleetscope.sources.sinks import write_lines

    lines = lambda *texts: spark.createDataFrame([(t,) for t in texts], "line string")
    first = write_lines(lines("b", "a", "é"), "test_report", order_by=["line"])
    assert [r.line for r in first.collect()] == ["a", "b", "é"]
    second = write_lines(lines("c"), "test_report")
    assert [r.line for r in second.collect()] == ["c"]
    report = lambda df: df.inputFiles()[0].split("/data/")[0]
    assert report(first) == report(second)
