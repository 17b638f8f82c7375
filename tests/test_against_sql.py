"""Check that every job with a reference SQL statement returns the same result as that statement in DuckDB."""

import importlib
import importlib.util

import pytest

from meterlens.plans.catalog import discover_jobs
from tests.support import assert_same_rows, assert_expected_columns, run_sql, settings


def _get_sql_statement(name: str, module: str) -> str | None:
    if not importlib.util.find_spec(f"{module}_sql"):
        return None
    return getattr(importlib.import_module(f"{module}_sql"), name.upper(), None)


JOBS = discover_jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := _get_sql_statement(name, job.__module__))
}

SIZE_DEPENDENT_JOBS = [
    "coded_files_to_profiles",
    "meter_files_to_profiles",
    "export_profile_csv",
    "assign_saved_clusters",
    "saved_cluster_sizes",
    "saved_model_silhouette",
    "area_under_roc",
    "area_under_pr",
    "fleet_curve_points",
    "describe_metrics",
    "best_results_report",
    "lookup_profiles",
    "lookup_metrics",
    "stream_cluster_counts",
]
SESSION_DEPENDENT_JOBS = [
    "meter_files_to_profiles",
    "prepare_profiles",
    "coded_file_audit",
    "resample_hourly_sum",
    "align_meters",
    "fill_hour_grid",
    "valid_day_yield",
    "validate_profiles",
    "profile_stats",
    "export_profile_json",
    "weighted_metrics",
    "assign_saved_clusters",
]


def assert_job_matches_sql(spark, name: str, data_dir: str) -> int:
    result = JOBS[name](spark, data_dir)
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert_expected_columns(name, result)
    assert_same_rows(result, expected)
    return expected.num_rows


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql(spark, data_dir, name):
    assert assert_job_matches_sql(spark, name, data_dir) > 0


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_matches_sql_on_large_data_code_paths(spark, sample_dir, as_if_large, name):
    assert_job_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", SESSION_DEPENDENT_JOBS)
def test_matches_sql_regardless_of_time_zone_and_ansi_mode(spark, odd_dir, name):
    # This time zone has a half-hour UTC offset and a DST transition within the edge-case readings.
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ansi.enabled": False,
        },
    ):
        assert_job_matches_sql(spark, name, odd_dir)
