import logging
from collections import Counter
from datetime import date

import numpy as np
import pytest

from meterlens import cli
from meterlens.plans import requests
from meterlens.plans.requests_sql import LOOKUP_PROFILES
from meterlens.sources.tables import table_path
from tests import odd_tables
from tests.odd_tables import RAMP_PROFILE
from tests.support import assert_same_rows, to_sorted_pandas, run_sql

DAY = date(2016, 5, 3)


@pytest.fixture
def profiles_path(tmp_path) -> str:
    """Write two versions of a day for meters "a" and "b"; the latest version for "b" is incomplete."""
    rows = [
        (1, "a", DAY, [1.0] * 24),
        (2, "a", DAY, RAMP_PROFILE),
        (3, "b", DAY, RAMP_PROFILE),
        (4, "b", DAY, RAMP_PROFILE[1:]),
    ]
    input_dir = odd_tables.write(
        tmp_path, {"day_profiles": odd_tables.to_arrow_table("day_profiles", rows)}
    )
    return table_path(input_dir, "day_profiles")


def test_counts_requests_per_series(spark, data_dir):
    matched_requests = run_sql(
        f"FROM ({LOOKUP_PROFILES}) JOIN form_requests USING (request_id)", data_dir
    ).to_pylist()
    expected, power_by_row_no = Counter(), {}
    for request in matched_requests:
        power = np.array(request["power"] or [], float)
        if len(power) == 24 and np.isfinite(power).all():
            power_by_row_no[request["row_no"]] = power
            for attack in range(7):
                patterns = (
                    "Normal Usage + All Attacks",
                    f"Normal Usage + Attack {attack}",
                )
                if attack == 0 or request["pattern_name"] in patterns:
                    expected[request["row_no"], attack] += 1
    series = requests.attack_chart_data(spark, data_dir).collect()
    assert series and sorted(
        ((row.row_no, row.attack), row.n_requests) for row in series
    ) == sorted(expected.items())
    for row in series:
        profile = power_by_row_no[row.row_no]
        if row.attack in (0, 5, 6):
            np.testing.assert_allclose(
                row.power, {0: profile, 5: profile.mean(), 6: profile[::-1]}[row.attack]
            )


def test_chart_day_matches_attack_chart_data(spark, sample_dir):
    charts_df = (
        requests.attack_chart_data(spark, sample_dir)
        .where("attack = 3")
        .drop("n_requests")
    )
    expected = charts_df.first()
    path = table_path(sample_dir, "day_profiles")
    assert requests.chart_day(
        spark, path, expected.meter_id, expected.profile_day, [3]
    ).collect() == [expected]


@pytest.mark.parametrize("attacks", [[], [0], [4, 2, 2], [0, 1, 3]])
def test_series_is_independent_of_other_selected_attacks(spark, profiles_path, attacks):
    all_series_df = requests.chart_day(spark, profiles_path, "a", DAY)
    selected_df = requests.chart_day(spark, profiles_path, "a", DAY, attacks)
    assert selected_df.count() == len(set(attacks))
    assert_same_rows(
        selected_df, all_series_df.where(all_series_df.attack.isin(attacks))
    )


def test_chart_day_skips_incomplete_days_and_rejects_unknown_attacks(
    spark, profiles_path
):
    assert requests.chart_day(spark, profiles_path, "b", DAY).isEmpty()
    with pytest.raises(ValueError, match="7"):
        requests.chart_day(spark, profiles_path, "a", DAY, [7])


def test_cli_charts_latest_version_of_day(spark, profiles_path, tmp_path, caplog):
    caplog.set_level(logging.INFO, "meterlens")
    cli.main(
        [
            "chart_day",
            profiles_path,
            "a",
            "2016-05-03",
            "--attacks",
            "0",
            "6",
            "--save",
            f"{tmp_path}/chart",
        ]
    )
    assert to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/chart"), "attack"
    ).power.map(list).tolist() == [RAMP_PROFILE, RAMP_PROFILE[::-1]]
