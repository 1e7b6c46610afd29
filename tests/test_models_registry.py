import pytest

from fleetscope.plans import models, registry
from tests.oracle import assert_matches_sql

CASES = [
    (models.top_models_by_flights_job, models.TOP_MODELS_BY_FLIGHTS_SQL),
    (models.top_models_by_flights_flown_only_job, models.TOP_MODELS_BY_FLIGHTS_FLOWN_ONLY_SQL),
    (models.model_number_flight_counts_job, models.MODEL_NUMBER_FLIGHT_COUNTS_SQL),
    (models.top_models_per_manufacturer_job, models.TOP_MODELS_PER_MANUFACTURER_SQL),
    (models.top_models_report_job, models.TOP_MODELS_REPORT_SQL),
    (registry.fleet_by_model_job, registry.FLEET_BY_MODEL_SQL),
    (registry.manufacturer_aircraft_job, registry.MANUFACTURER_AIRCRAFT_SQL),
    (registry.aircraft_model_normalized_job, registry.AIRCRAFT_MODEL_NORMALIZED_SQL),
    (registry.model_family_catalog_job, registry.MODEL_FAMILY_CATALOG_SQL),
    (registry.manufacturer_spelling_variants_job, registry.MANUFACTURER_SPELLING_VARIANTS_SQL),
    (registry.duplicate_tail_registrations_job, registry.DUPLICATE_TAIL_REGISTRATIONS_SQL),
    (registry.registry_head_rows_job, registry.REGISTRY_HEAD_ROWS_SQL),
    (registry.registry_tail_rows_job, registry.REGISTRY_TAIL_ROWS_SQL),
    (registry.unflown_aircraft_job, registry.UNFLOWN_AIRCRAFT_SQL),
    (registry.manufacturer_fleet_summary_job, registry.MANUFACTURER_FLEET_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), sql, d)


def test_inferred_schema(spark, medium_dir):
    rows = [tuple(r) for r in registry.inferred_schema_job(spark, medium_dir).collect()]
    assert rows == [
        (1, "tailnum", "string"),
        (2, "type", "string"),
        (3, "manufacturer", "string"),
        (4, "issue_date", "date"),
        (5, "model", "string"),
        (6, "status", "string"),
        (7, "aircraft_type", "string"),
        (8, "engine_type", "string"),
        (9, "year", "int"),
    ]


def test_ordered_queries_keep_order(spark, medium_dir):
    rows = registry.fleet_by_model_job(spark, medium_dir).collect()
    counts = [r.n_aircraft for r in rows]
    assert counts == sorted(counts, reverse=True)
    top = models.top_models_by_flights_job(spark, medium_dir).collect()
    assert [r.n_flights for r in top] == sorted((r.n_flights for r in top), reverse=True)
