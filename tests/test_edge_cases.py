"""Boundary tests with hand-computed expected values, and tests of training jobs on degenerate input."""

from datetime import date
from math import nan

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from meterlens.functions.profile import is_valid
from meterlens.functions.text import meter_of_file, parse_power
from meterlens.functions.times import format_time, slot_to_timestamp
from meterlens.operators import profiles, resampling
from meterlens.plans.catalog import discover_jobs
from meterlens.plans.inputs import load_profiles
from tests import odd_tables
from tests.odd_tables import RAMP_PROFILE
from tests.support import assert_expected_columns
from tests.test_against_sql import SQL_STATEMENTS

JOBS = discover_jobs()
TRAINING_JOBS = [
    "kmeans_sweep",
    "cluster_mixed_days",
    "cluster_meters_pca",
    "cluster_fleet_days",
    "refit_saved_models",
    "evaluate_mlp",
    "evaluate_clustered_trees_pca",
    "fleet_random_forest",
    "fleet_mlp",
    "score_new_days",
]


def apply_column_function(spark, column_fn, cases: dict, data_type: str) -> dict:
    df = spark.createDataFrame([(case,) for case in cases], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_converts_slot_codes_to_timestamps(spark):
    cases = {
        19941: "2009-07-18 20:30:00",
        19548: "2009-07-15 00:00:00",
        101: "2009-01-01 00:30:00",
        99: None,
        100_000: None,
    }
    assert (
        apply_column_function(
            spark, lambda code: format_time(slot_to_timestamp(code)), cases, "int"
        )
        == cases
    )


def test_extracts_meter_id_from_file_path(spark):
    cases = {
        "2015/Apt7_2015.csv": "Apt7",
        "2016/Apt7.csv": "Apt7",
        "2014/Apt7_15.csv": "Apt7_15",
        "Apt7.csv": None,
    }
    assert apply_column_function(spark, meter_of_file, cases, "string") == cases


def test_parses_power_arrays_from_strings(spark):
    cases = {
        "[1.5, nan, 2]": [1.5, None, 2.0],
        "[]": [],
        "[7.5e-05,,1f": [7.5e-05, None, None],
        None: None,
    }
    assert apply_column_function(spark, parse_power, cases, "string") == cases


@pytest.mark.parametrize(
    ("power", "expected"),
    [
        (RAMP_PROFILE, True),
        ([0.0, 0.0, *RAMP_PROFILE[2:]], True),
        ([0.0, 1.0, 0.0, 1.0, 0.0, *RAMP_PROFILE[5:]], False),
        (RAMP_PROFILE[1:], False),
        ([-0.1, *RAMP_PROFILE[1:]], False),
        ([nan, *RAMP_PROFILE[1:]], False),
        ([None, *RAMP_PROFILE[1:]], False),
        (None, False),
    ],
)
def test_profile_validation(spark, power, expected):
    df = spark.createDataFrame([(power,)], "power array<double>")
    assert df.select(is_valid(col("power"))).first()[0] is expected


def test_profile_statistics(spark):
    days_df = spark.createDataFrame(
        [(RAMP_PROFILE,), ([0.1] * 24,), ([1.0, None, 3.0],)], "power array<double>"
    )
    ramp, constant, with_nulls = (
        profiles.with_null_safe_statistics(days_df).drop("power").collect()
    )
    assert ramp == pytest.approx((12.5, 6.922187, 1, 24))
    assert constant == (0.1, 0, 0.1, 0.1) and with_nulls == (2, 1, 1, 3)
    assert profiles.with_statistics(profiles.filter_complete_days(days_df)).drop(
        "power"
    ).collect() == [ramp, constant]


def test_meter_id_filter_uses_exact_match(spark, odd_dir):
    profiles_df = load_profiles(spark, odd_dir)
    assert {
        row.meter_id
        for row in profiles.select_profiles(profiles_df, meter_id="Apt1").collect()
    } == {"Apt1"}
    assert profiles.select_profiles(profiles_df).count() == profiles_df.count()


def test_readings_per_hour_must_divide_hour_evenly(spark):
    with pytest.raises(ValueError, match="7 intervals"):
        resampling.hourly_sums(spark.range(0), readings_per_hour=7)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - SQL_STATEMENTS.keys()))
def test_jobs_handle_empty_input(spark, empty_dir, name):
    summary_row_counts = {
        "compare_feature_sets": 27,
        "describe_network_results": 1,
        "network_results_report": 2,
    }
    result_df = JOBS[name](spark, empty_dir)
    assert_expected_columns(name, result_df)
    assert len(result_df.collect()) == summary_row_counts.get(name, 0)


@pytest.fixture(scope="module")
def absurd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables plus a day with a synthetic corrupt value that overflows when squared."""
    tables = odd_tables.build_tables()
    corrupt_day = (10_000, "regular", date(2016, 6, 1), [1e300, *RAMP_PROFILE[1:]])
    for name, row in {
        "day_profiles": corrupt_day,
        "labelled_days": (*corrupt_day, True),
    }.items():
        tables[name] = pa.concat_tables(
            [tables[name], odd_tables.to_arrow_table(name, [row])]
        )
    return odd_tables.write(tmp_path_factory.mktemp("absurd"), tables)


@pytest.mark.parametrize("name", TRAINING_JOBS)
def test_training_jobs_tolerate_extreme_outlier(spark, absurd_dir, name):
    assert JOBS[name](spark, absurd_dir).collect()
