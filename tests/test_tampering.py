"""Tests for tampering attacks, the training set and the random split. Random values are checked by distribution."""

import numpy as np
import pandas as pd
import pytest

from meterlens.operators import tampering
from meterlens.plans import requests, training_data
from meterlens.plans.inputs import load_valid_days
from meterlens.plans.inputs_sql import IS_COMPLETE, VALID_DAYS
from meterlens.plans.requests_sql import LOOKUP_PROFILES
from tests.support import assert_same_rows, to_sorted_pandas, run_sql


def load_untampered_days(data_dir: str) -> pd.DataFrame:
    return run_sql(f"{VALID_DAYS} ORDER BY row_no", data_dir).to_pandas()


def compute_summary_stats(power: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [power.mean(axis=1), power.std(axis=1), power.min(axis=1), power.max(axis=1)]
    )


def assert_equally_likely(outcomes: np.ndarray, possible_outcomes: range) -> None:
    assert set(outcomes) <= set(possible_outcomes)
    probability = 1 / len(possible_outcomes)
    for outcome in possible_outcomes:
        assert (
            abs((outcomes == outcome).mean() - probability)
            < 5 * (probability * (1 - probability) / len(outcomes)) ** 0.5
        )


def assert_uniform_factors(factors: np.ndarray) -> None:
    assert_equally_likely(np.floor(factors.ravel() * 10), range(1, 8))


def assert_attack_applied(
    attack: int, original: np.ndarray, reported: np.ndarray
) -> None:
    mean = np.full(24, original.mean())
    if attack in (0, 5, 6):
        np.testing.assert_allclose(
            reported, {0: original, 5: mean, 6: original[::-1]}[attack]
        )
    elif attack == 2:
        windows = (
            np.isin(range(24), range(s, s + d))
            for d in range(4, 24)
            for s in range(24 - d)
        )
        assert any(
            (reported == np.where(window, 0.0, original)).all() for window in windows
        )
    else:
        baseline = mean if attack == 4 else original
        factors = reported[baseline != 0] / baseline[baseline != 0]
        assert (reported[baseline == 0] == 0).all() and (
            (factors >= 0.1) & (factors <= 0.8)
        ).all()
        if len(factors) > 1:
            assert np.allclose(factors, factors[0]) == (attack == 1)


def test_scale_samples_one_factor_per_day(spark, data_dir):
    result = to_sorted_pandas(training_data.attack_scale(spark, data_dir), "row_no")
    factors = result.factor.to_numpy()
    np.testing.assert_array_equal(
        np.stack(result.power),
        np.stack(load_untampered_days(data_dir).power) * factors[:, None],
    )
    assert_uniform_factors(factors)


def test_zero_window_excludes_last_hour(spark, data_dir):
    result = to_sorted_pandas(
        training_data.attack_zero_window(spark, data_dir), "row_no"
    )
    expected = np.stack(load_untampered_days(data_dir).power)
    for day, start, length in zip(expected, result.start_hour, result.n_hours):
        day[start : start + length] = 0
    np.testing.assert_array_equal(np.stack(result.power), expected)
    assert_equally_likely(result.n_hours.to_numpy(), range(4, 24))
    assert (
        result.start_hour.min() == 0
        and (result.start_hour + result.n_hours).max() == 23
    )
    assert abs(result.start_hour.mean() - 4.75) < 5 * result.start_hour.sem()


def test_hourly_scale_samples_independent_factor_per_hour(spark, data_dir):
    result = to_sorted_pandas(
        training_data.attack_hourly_scale(spark, data_dir), "row_no"
    )
    factors = np.stack(result.factors)
    np.testing.assert_array_equal(
        np.stack(result.power), np.stack(load_untampered_days(data_dir).power) * factors
    )
    assert_uniform_factors(factors)
    assert np.abs(np.corrcoef(factors.T) - np.eye(24)).max() < 5 / len(factors) ** 0.5


def test_scaled_mean_reports_fractions_of_daily_mean(spark, data_dir):
    result = to_sorted_pandas(
        training_data.attack_scaled_mean(spark, data_dir), "row_no"
    )
    means = np.stack(load_untampered_days(data_dir).power).mean(axis=1)
    factors = np.stack(result.factors)
    np.testing.assert_allclose(result.mean_power, means)
    np.testing.assert_allclose(np.stack(result.power), means[:, None] * factors)
    assert_uniform_factors(factors)


def test_inject_theft_applies_assigned_attack_to_each_copy(spark, data_dir):
    tampered = to_sorted_pandas(training_data.inject_theft(spark, data_dir), "row_no")
    untampered = load_untampered_days(data_dir)
    assert (
        tampered.copy_no.tolist() == (-untampered.row_no).tolist()
        and not tampered.is_normal.any()
    )
    assert_equally_likely(tampered.attack.to_numpy(), range(1, 7))
    for attack, original, reported in zip(
        tampered.attack, untampered.power, tampered.power
    ):
        assert_attack_applied(attack, original, reported)
    summary_stats = tampered[["mean_power", "std_power", "min_power", "max_power"]]
    np.testing.assert_allclose(
        summary_stats, compute_summary_stats(np.stack(tampered.power)), atol=1e-12
    )
    assert (tampered.std_power[tampered.attack == 5] == 0).all()


def test_training_set_pairs_each_day_with_tampered_copy(spark, data_dir):
    result = to_sorted_pandas(
        training_data.build_training_set(spark, data_dir), "true_label", "row_no"
    )
    tampered = to_sorted_pandas(training_data.inject_theft(spark, data_dir), "row_no")
    untampered = load_untampered_days(data_dir)
    power = np.stack([*untampered.power, *tampered.power])
    assert result.attack.tolist() == [0] * len(untampered) + tampered.attack.tolist()
    assert (result.true_label == (result.attack > 0)).all()
    np.testing.assert_allclose(
        np.stack(result.features),
        np.hstack([power, compute_summary_stats(power)]),
        atol=1e-12,
    )


def test_tampering_depends_on_seed_but_not_row_order(spark, tiny_dir):
    days = load_valid_days(spark, tiny_dir)
    baseline = tampering.with_tampered_copies(days, seed=1)
    assert_same_rows(
        tampering.with_tampered_copies(days.repartition(5), seed=1), baseline
    )
    with pytest.raises(AssertionError):
        assert_same_rows(tampering.with_tampered_copies(days, seed=2), baseline)


def test_hidden_energy_by_attack(spark, sample_dir):
    result = to_sorted_pandas(
        training_data.hidden_energy_by_attack(spark, sample_dir), "meter_id", "attack"
    )
    untampered = load_untampered_days(sample_dir)
    daily_kwh_by_meter = untampered.power.map(sum).groupby(untampered.meter_id)
    np.testing.assert_allclose(result.true_kwh, daily_kwh_by_meter.sum().repeat(6))
    np.testing.assert_array_equal(result.n_days, daily_kwh_by_meter.size().repeat(6))
    np.testing.assert_allclose(result.hidden_kwh, result.true_kwh - result.reported_kwh)
    assert (result.hidden_kwh[result.attack >= 5] == 0).all()

    zero_probs = sum(
        np.isin(range(24), range(s, s + d)) / (20 * (24 - d))
        for d in range(4, 24)
        for s in range(24 - d)
    )
    hourly_kwh = np.stack(untampered.power).sum(axis=0)
    reported_ratios = result.groupby("attack").reported_kwh.sum() / hourly_kwh.sum()
    np.testing.assert_allclose(
        reported_ratios,
        [0.45, 1 - hourly_kwh @ zero_probs / hourly_kwh.sum(), 0.45, 0.45, 1, 1],
        atol=0.015,
    )


def test_random_split_preserves_row_count_and_train_fraction(spark, sample_dir):
    result = to_sorted_pandas(
        training_data.random_split(spark, sample_dir), "sample_id"
    )
    assert len(result) == run_sql("FROM labelled_days", sample_dir).num_rows
    is_train = result.split_name.map({"train": 1, "test": 0})
    for _, group in [
        (None, is_train),
        *is_train.groupby(result.is_normal),
        *is_train.groupby(result.meter_id),
    ]:
        assert abs(group.mean() - 0.7) < 5 * (0.21 / len(group)) ** 0.5


def test_attack_series_includes_original_profile_and_requested_attacks(spark, data_dir):
    query = f"FROM ({LOOKUP_PROFILES}) JOIN form_requests USING (request_id) WHERE {IS_COMPLETE}"
    matched_requests = run_sql(query, data_dir).to_pandas().set_index("request_id")
    result = to_sorted_pandas(
        requests.attack_series(spark, data_dir), "request_id", "attack", "hour_no"
    )
    assert set(result.request_id) == set(matched_requests.index)
    for request_id, rows in result.groupby("request_id"):
        pattern, original = (
            matched_requests.pattern_name[request_id],
            matched_requests.power[request_id],
        )
        requested_attacks = [
            n
            for n in range(1, 7)
            if pattern in (f"Normal Usage + Attack {n}", "Normal Usage + All Attacks")
        ]
        assert rows.attack.unique().tolist() == [0, *requested_attacks]
        for attack, series in rows.groupby("attack"):
            assert series.hour_no.tolist() == list(range(24))
            np.testing.assert_array_equal(series.normal_power, original)
            assert_attack_applied(attack, original, series.power.to_numpy())
