import pandas as pd
import pytest

from meterlens.plans import detection
from tests.support import to_sorted_pandas, run_sql

KEY_COLUMNS = ("meter_id", "attack")


@pytest.fixture(scope="module")
def tiny_result(spark, tiny_dir) -> pd.DataFrame:
    return to_sorted_pandas(
        detection.backtest_theft_detection(spark, tiny_dir), *KEY_COLUMNS
    )


def test_each_case_is_ranked_against_other_meters_baselines(spark, data_dir):
    cases = to_sorted_pandas(
        detection.backtest_theft_detection(spark, data_dir), *KEY_COLUMNS
    )
    baseline = cases.query("attack == 0")
    assert len(baseline) and cases.attack.tolist() == list(range(7)) * len(baseline)
    assert (cases.flagged_share == cases.n_flagged / cases.n_new).all()
    assert (cases.first_alarm_day.isna() == (cases.n_flagged == 0)).all()
    assert (cases.groupby("meter_id")[["n_history", "n_new"]].nunique() == 1).all(
        axis=None
    )
    for case in cases.itertuples():
        other_meters = baseline[baseline.meter_id != case.meter_id]
        assert (
            case.rank_no == 1 + (other_meters.flagged_share > case.flagged_share).sum()
        )


def test_baseline_matches_score_new_days(spark, data_dir):
    scores = to_sorted_pandas(
        detection.score_new_days(spark, data_dir).where("n_history > 0"), "row_no"
    )
    expected = {
        meter: (
            days.n_history.max(),
            len(days),
            days.is_suspect.sum(),
            min(days.profile_day[days.is_suspect], default=None),
        )
        for meter, days in scores.groupby("meter_id")
    }
    cases = (
        detection.backtest_theft_detection(spark, data_dir)
        .where("attack = 0")
        .collect()
    )
    assert {
        row.meter_id: (row.n_history, row.n_new, row.n_flagged, row.first_alarm_day)
        for row in cases
    } == expected


def test_high_detection_rate_and_low_false_positive_rate(spark, sample_dir):
    cases = to_sorted_pandas(
        detection.backtest_theft_detection(spark, sample_dir), *KEY_COLUMNS
    )
    totals = cases.groupby("attack")[["n_flagged", "n_new"]].sum()
    false_positive_rate, *detection_rates = totals.n_flagged / totals.n_new
    assert false_positive_rate < 0.35 and min(detection_rates) > 0.7


def test_oversized_meter_gives_same_result(spark, tiny_dir, tiny_result, as_if_large):
    assert run_sql(
        "SELECT meter_id FROM day_profiles GROUP BY 1 HAVING count(*) > 240", tiny_dir
    ).num_rows
    pd.testing.assert_frame_equal(
        to_sorted_pandas(
            detection.backtest_theft_detection(spark, tiny_dir), *KEY_COLUMNS
        ),
        tiny_result,
    )
