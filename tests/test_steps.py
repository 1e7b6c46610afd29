import pytest

from fleetscope.plans import steps
from tests.oracle import assert_matches_sql

NAMES = [
    "select_columns", "rename_column", "filter_country", "drop_column", "filter_manufacturer",
    "derive_column", "strip_hyphens", "join_left_using", "filter_not_null", "join_inner_on",
    "drop_null_rows", "join_left_broadcast", "count_by_airline_model", "top_k_per_airline",
]
ORDERED = ["sort_by_rank", "sort_by_count_desc"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_step_matches_sql(spark, request, name, folder):
    d = request.getfixturevalue(folder)
    job = getattr(steps, f"{name}_job")
    assert_matches_sql(job(spark, d), getattr(steps, f"{name.upper()}_SQL"), d)


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_step_matches_sql_in_order(spark, odd_dir, name):
    job = getattr(steps, f"{name}_job")
    assert_matches_sql(job(spark, odd_dir), getattr(steps, f"{name.upper()}_SQL"), odd_dir, ordered=True)


def test_trim_headers_and_struct_wrap(spark, small_dir):
    assert "carrier_code" in steps.trim_headers_job(spark, small_dir).columns
    row = steps.struct_wrap_job(spark, small_dir).first()
    assert row.aircrafts_per_airline[0].aircraft
    names = [r.name for r in steps.sort_by_name_job(spark, small_dir).collect()]
    assert names == sorted(names, key=lambda s: s.encode("utf-8"))
