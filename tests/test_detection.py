"""Detectors trained on earlier days and applied to later ones."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from meterlens.models import pooled_classifiers
from meterlens.operators import tampering
from meterlens.plans import detection, streams
from meterlens.plans.inputs import load_labelled_samples, load_valid_days
from meterlens.plans.inputs_sql import IS_COMPLETE
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    day_features,
    to_sorted_pandas,
    load_labelled_features,
    pairwise_auroc,
    run_sql,
)

JULY = date(2016, 7, 1)
NEW_DAYS_SQL = f"FROM day_profiles WHERE profile_day >= DATE '{JULY}' AND {IS_COMPLETE} ORDER BY row_no"


@pytest.fixture
def attacked_dir(spark, sample_dir, tmp_path) -> str:
    """The sample tables with every valid day from July on tampered with."""
    days = load_valid_days(spark, sample_dir)
    attack = when(
        col("profile_day") >= JULY, tampering.random_attack(seed=5)
    ).otherwise(0)
    profiles = (
        tampering.apply_attack(days, attack, seed=5).select(*days.columns).toArrow()
    )
    labelled = run_sql("FROM labelled_days", sample_dir)
    return odd_tables.write(
        tmp_path, {"day_profiles": profiles, "labelled_days": labelled}
    )


def assert_scores_days_after_cutoff(result: pd.DataFrame, data_dir: str) -> None:
    later = load_labelled_features(data_dir).query("profile_day >= @JULY")
    columns = ["sample_id", "meter_id", "true_label"]
    assert result[columns].values.tolist() == later[columns].values.tolist()
    scored = result.dropna(subset="score")
    assert result.prediction.count() == len(scored)
    assert (
        scored.score.between(0, 1).all()
        and (scored.prediction == (scored.score > 0.5)).all()
    )


def accuracy(result: pd.DataFrame) -> float:
    return (result.prediction == result.true_label)[result.score.notna()].mean()


def count_history_days(data_dir: str) -> pd.Series:
    return (
        day_features(data_dir).query("profile_day < @JULY").groupby("meter_id").size()
    )


@pytest.mark.parametrize(
    "job",
    ["fleet_decision_tree", "fleet_random_forest", "fleet_boosted_trees", "fleet_mlp"],
)
def test_fleet_models(spark, sample_dir, job):
    result = to_sorted_pandas(getattr(detection, job)(spark, sample_dir), "sample_id")
    assert_scores_days_after_cutoff(result, sample_dir)
    assert accuracy(result) > 0.8
    assert pairwise_auroc(result.true_label, result.score) > 0.88


def test_later_days_do_not_influence_a_fleet_model(spark, tiny_dir, tmp_path):
    flipped = f"""
        SELECT * REPLACE (is_normal != (profile_day >= DATE '{JULY}') AS is_normal)
        FROM labelled_days ORDER BY sample_id DESC"""
    flipped_dir = odd_tables.write(
        tmp_path, {"labelled_days": run_sql(flipped, tiny_dir)}
    )
    results = (
        detection.fleet_random_forest(spark, folder).drop("true_label")
        for folder in (tiny_dir, flipped_dir)
    )
    assert_same_rows(*results)


@pytest.mark.parametrize(
    ("kept", "expected"),
    [("true_label = 0", 0.0), ("true_label = 1", 1.0), ("false", None)],
)
def test_fleet_model_without_two_classes(spark, odd_dir, tmp_path, kept, expected):
    samples = load_labelled_samples(spark, odd_dir)
    pooled_classifiers.fit_classifier(samples.where(kept), "gbt").save(
        f"{tmp_path}/model"
    )
    scored = pooled_classifiers.score(PipelineModel.load(f"{tmp_path}/model"), samples)
    assert {row.score for row in scored.collect()} == {expected}


def test_trees_per_meter(spark, varied_dir):
    result = to_sorted_pandas(
        detection.meter_tree_predictions(spark, varied_dir), "sample_id"
    )
    tampered_share = (
        load_labelled_features(varied_dir)
        .query("profile_day < @JULY")
        .groupby("meter_id")
        .true_label.mean()
    )
    share = result.meter_id.map(tampered_share)
    assert (result.score.isna() == share.isna()).all()
    assert (result.score == share)[share.isin([0, 1])].all()
    assert set(result.model) == {"dtc", "rfc", "gbt"}
    for _, rows in result.groupby("model"):
        assert_scores_days_after_cutoff(rows, varied_dir)
        assert accuracy(rows) > 0.8


def test_days_routed_by_their_own_values(spark, varied_dir):
    result = to_sorted_pandas(
        detection.routed_cluster_predictions(spark, varied_dir), "sample_id"
    )
    assert_scores_days_after_cutoff(result, varied_dir)
    honest = load_labelled_features(varied_dir).query(
        "profile_day < @JULY and true_label == 0"
    )
    has_model = result.meter_id.isin(honest.meter_id)
    assert (result.cluster_no.notna() == has_model).all() and (
        result.score.notna() == has_model
    ).all()
    assert accuracy(result) > 0.8


def test_new_days_are_scored_by_stored_forests(spark, varied_dir, tmp_path):
    result = to_sorted_pandas(
        detection.score_new_days(spark, varied_dir, str(tmp_path)), "row_no"
    )
    history = count_history_days(varied_dir)
    assert (
        result.row_no.tolist()
        == run_sql(NEW_DAYS_SQL, varied_dir)["row_no"].to_pylist()
    )
    assert (result.n_history == result.meter_id.map(history).fillna(0)).all()
    assert (result.score.isna() == (result.n_history == 0)).all()
    scored = result.dropna(subset="is_suspect")
    assert (
        scored.is_suspect == (scored.score > 0.5)
    ).all() and scored.is_suspect.mean() < 0.4
    assert spark.read.parquet(f"{tmp_path}/forests").count() == len(history)


def test_meters_are_ranked_by_their_flagged_share(spark, varied_dir):
    result = to_sorted_pandas(
        detection.rank_suspect_meters(spark, varied_dir), "meter_id"
    )
    new_days = run_sql(NEW_DAYS_SQL, varied_dir).to_pandas().groupby("meter_id").size()
    expected = (
        pd.concat([count_history_days(varied_dir), new_days], axis=1, join="inner")
        .sort_index()
        .reset_index()
    )
    assert (
        result[["meter_id", "n_history", "n_new"]].values.tolist()
        == expected.values.tolist()
    )
    np.testing.assert_allclose(result.flagged_share, result.n_flagged / result.n_new)
    assert (
        result.rank_no == result.flagged_share.rank(method="min", ascending=False)
    ).all()
    assert result.n_flagged.sum() < 0.4 * result.n_new.sum()


def test_attacked_days_are_caught(spark, attacked_dir):
    assert (
        to_sorted_pandas(detection.score_new_days(spark, attacked_dir), "row_no")
        .is_suspect.dropna()
        .mean()
        > 0.8
    )
    ranked = to_sorted_pandas(
        detection.rank_suspect_meters(spark, attacked_dir), "meter_id"
    )
    assert ranked.n_flagged.sum() > 0.8 * ranked.n_new.sum()
    streamed = to_sorted_pandas(
        streams.stream_score_days(spark, attacked_dir), "row_no"
    )
    is_attacked = streamed.profile_day >= JULY
    assert (
        streamed.is_suspect[is_attacked].mean() > 0.7
        and streamed.is_suspect[~is_attacked].mean() < 0.3
    )
