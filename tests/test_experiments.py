"""Tests for hold-out experiments: result completeness, test-set accuracy and chance-level metrics on random labels."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from meterlens.learners import curves
from meterlens.models import experiments as steps
from meterlens.models import pooled_classifiers
from meterlens.models.detectors import MODELS, Detector, fit_and_measure
from meterlens.operators import resampling
from meterlens.operators.samples import split_randomly
from meterlens.plans import experiments
from meterlens.plans.inputs import load_labelled_samples, load_valid_days
from meterlens.plans.readings_sql import VALID_DAY_YIELD
from meterlens.scaling.groups import Groups
from meterlens.scaling.limits import MAX_GROUP_ROWS
from meterlens.schemas import TREE_METRICS
from meterlens.storage import materialize
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    day_features,
    to_sorted_pandas,
    load_labelled_features,
    pairwise_auroc,
    run_sql,
    settings,
)

TREE_METRIC_COLUMNS = list(TREE_METRICS)
METRIC_NAMES = ["accuracy", "auroc", "auprc"]
MODEL_KEY_COLUMNS = ["meter_id", "clustering", "classification"]


def assert_counts_valid_days(result: pd.DataFrame, data_dir: str) -> None:
    assert set(zip(result.meter_id, result.n_days)) == set(
        day_features(data_dir).groupby("meter_id").size().items()
    )


def test_evaluates_trees_per_meter(spark, varied_dir):
    result = to_sorted_pandas(experiments.evaluate_trees(spark, varied_dir), "meter_id")
    assert_counts_valid_days(result, varied_dir)
    assert (result.n_train + result.n_test == 2 * result.n_days).all()
    assert (
        result.dtc_acc.isna() == ((result.n_train == 0) | (result.n_test == 0))
    ).all()
    assert result[TREE_METRIC_COLUMNS].stack().between(0, 1).all()
    assert result.n_train.sum() / result.n_days.sum() / 2 == pytest.approx(
        0.7, abs=0.08
    )
    assert (result[result.n_days >= 60][TREE_METRIC_COLUMNS].mean() > 0.78).all()


def test_evaluates_mlp_per_meter(spark, varied_dir):
    result = to_sorted_pandas(experiments.evaluate_mlp(spark, varied_dir), "meter_id")
    assert (
        result.n_rows.tolist()
        == load_labelled_features(varied_dir).groupby("meter_id").size().tolist()
    )
    assert (
        result.accuracy.isna() == ((result.n_train == 0) | (result.n_test == 0))
    ).all()
    assert result.accuracy[result.n_rows >= 120].mean() > 0.8


@pytest.mark.parametrize(
    ("job", "n_sides"),
    [(experiments.evaluate_trees_by_day, 1), (experiments.evaluate_trees, 2)],
)
def test_only_split_by_day_prevents_train_test_day_overlap(
    spark, tiny_dir, monkeypatch, job, n_sides
):
    captured_samples = []

    def spy_fit_and_measure(samples, *args):
        captured_samples.append(to_sorted_pandas(samples.rows(), "meter_id"))
        return fit_and_measure(samples, *args)

    monkeypatch.setattr(steps, "fit_and_measure", spy_fit_and_measure)
    result, (samples,) = (
        to_sorted_pandas(job(spark, tiny_dir), "meter_id"),
        captured_samples,
    )
    assert (
        samples.groupby(["meter_id", "profile_day"]).is_train.nunique().max() == n_sides
    )
    assert (
        result.n_train.tolist() == samples.groupby("meter_id").is_train.sum().tolist()
    )
    assert (result[result.n_days >= 60][TREE_METRIC_COLUMNS].mean() > 0.78).all()


def test_evaluates_fleet_mlp_on_per_meter_test_sets(spark, tiny_dir):
    samples_df = split_randomly(load_labelled_samples(spark, tiny_dir), "sample_id")
    model = pooled_classifiers.fit_classifier(samples_df.where("is_train"), "mlp", [12])
    scored = to_sorted_pandas(
        pooled_classifiers.score(model, samples_df.where("NOT is_train")), "sample_id"
    )
    result = to_sorted_pandas(
        experiments.evaluate_fleet_mlp(spark, tiny_dir, hidden=[12]), "meter_id"
    )
    for row, (meter, group) in zip(
        result.itertuples(), scored.groupby("meter_id"), strict=True
    ):
        assert (row.meter_id, row.n_tampered, row.n_normal) == (
            meter,
            group.true_label.sum(),
            (1 - group.true_label).sum(),
        )
        assert row.accuracy == pytest.approx(
            ((group.score > 0.5) == group.true_label).mean()
        )
        if row.n_tampered and row.n_normal:
            assert row.auroc == pytest.approx(
                pairwise_auroc(group.true_label, group.score)
            )
            assert row.auprc == pytest.approx(
                curves.compute_auc_metrics(
                    group.true_label.to_numpy(), group.score.to_numpy()
                )[1]
            )


def test_summarises_saved_mlp_results(spark, sample_dir, tmp_path):
    saved_results = to_sorted_pandas(
        experiments.evaluate_mlp(spark, sample_dir, str(tmp_path), hidden=[1]),
        "meter_id",
    )
    summary = to_sorted_pandas(
        experiments.describe_network_results(spark, str(tmp_path)), "metric"
    )
    np.testing.assert_allclose(
        summary.loc[0, "n_values":].astype(float), saved_results.accuracy.describe()
    )
    assert (
        experiments.describe_network_results(spark, sample_dir).first().mean_value
        > summary.mean_value[0]
    )


def test_evaluates_trees_per_cluster(spark, data_dir):
    result = to_sorted_pandas(
        experiments.evaluate_clustered_trees(spark, data_dir), "meter_id"
    )
    assert_counts_valid_days(result, data_dir)
    assert (result.n_per_k.map(sum) == result.n_days).all()
    assert all(
        (result[column].map(len) == result.k).all()
        for column in ["n_per_k", *TREE_METRIC_COLUMNS]
    )
    clusters = result.explode(["n_per_k", *TREE_METRIC_COLUMNS])
    assert (clusters[clusters.n_per_k >= 25][TREE_METRIC_COLUMNS].mean() > 0.8).all()


def test_evaluates_mlp_per_cluster(spark, data_dir):
    result = to_sorted_pandas(
        experiments.evaluate_clustered_mlp(spark, data_dir), "meter_id"
    )
    assert_counts_valid_days(result, data_dir)
    weighted_accuracy = [
        np.average(row.mlp_acc, weights=row.n_per_k) for row in result.itertuples()
    ]
    np.testing.assert_allclose(result.mlp_acc_agg, weighted_accuracy)
    assert result.mlp_acc_agg[result.n_days >= 60].mean() > 0.85


def test_evaluates_trees_per_cluster_with_pca(spark, data_dir):
    result = to_sorted_pandas(
        experiments.evaluate_clustered_trees_pca(spark, data_dir), "meter_id", "model"
    )
    assert_counts_valid_days(result, data_dir)
    assert result.model.tolist() == ["dtc", "gbt", "rfc"] * result.meter_id.nunique()
    assert (
        result[result.n_days >= 60].groupby("model")[METRIC_NAMES].mean() > 0.8
    ).all(axis=None)


def test_evaluates_oversized_clusters_without_dropping_rows(spark, tiny_dir):
    detectors = [Detector("dtc", "pca"), Detector("rfc", "hours")]
    with settings(spark, {MAX_GROUP_ROWS: 130}):
        days_df = load_valid_days(spark, tiny_dir)
        metrics_df = steps.evaluate_clusters(
            steps.valid_days_by_meter(days_df), detectors, on_components=True
        )
        result = to_sorted_pandas(metrics_df, "meter_id", "cluster_no")
    assert result.groupby("model").n_days.sum().tolist() == [days_df.count()] * 2
    oversized = result[result.n_days > 130]
    assert len(oversized) and (oversized[METRIC_NAMES] > 0.8).all(axis=None)


def test_feature_sets_use_same_samples(spark, sample_dir, tmp_path):
    summary = to_sorted_pandas(
        experiments.compare_feature_sets(spark, sample_dir, str(tmp_path)),
        "feature_set",
        "metric",
    )
    saved_df = spark.read.parquet(f"{tmp_path}/feature_set_results")
    assert_same_rows(
        saved_df.where("feature_set = 'hours_stats'").drop("feature_set"),
        experiments.evaluate_trees(spark, sample_dir),
    )
    per_meter = to_sorted_pandas(saved_df, "meter_id")
    assert (per_meter.groupby("meter_id").n_train.nunique() == 1).all()
    expected = (
        per_meter.melt("feature_set", TREE_METRIC_COLUMNS)
        .groupby(["feature_set", "variable"])
        .value.describe()
    )
    np.testing.assert_allclose(summary.loc[:, "n_values":], expected)
    assert (summary.n_meters == per_meter.meter_id.nunique()).all() and (
        summary.q50 > 0.8
    ).all()


def test_random_labels_give_chance_level_metrics(spark, sample_dir):
    samples_df = split_randomly(load_labelled_samples(spark, sample_dir), "sample_id")
    random_labels_df = samples_df.withColumn("true_label", pmod(F.hash("sample_id"), 2))
    result = to_sorted_pandas(
        fit_and_measure(
            Groups.of(random_labels_df, ["meter_id"]),
            [Detector(model) for model in MODELS],
        ),
        "meter_id",
    )
    np.testing.assert_allclose(
        result[result.n_test >= 30].groupby("model")[METRIC_NAMES[:2]].mean(),
        0.5,
        atol=0.06,
    )


def test_results_are_independent_of_row_order_and_other_meters(spark, tiny_dir):
    days_df = load_valid_days(spark, tiny_dir)
    detectors = [Detector(model) for model in MODELS]
    is_target_meter = col("meter_id") == days_df.first().meter_id
    single_meter, all_meters = map(
        steps.valid_days_by_meter,
        (materialize(days_df.where(is_target_meter).repartition(5)), days_df),
    )
    expected_df = steps.evaluate_meters(all_meters, detectors).where(is_target_meter)
    assert_same_rows(steps.evaluate_meters(single_meter, detectors), expected_df)


def test_rejects_unknown_options_before_reading_input(spark):
    with pytest.raises(ValueError, match="K-Means"):
        experiments.run_experiment(spark, "no such folder", clustering="kmeans")
    with pytest.raises(ValueError, match="Random Forest"):
        experiments.run_experiment(spark, "no such folder", classification="")
    with pytest.raises(ValueError, match="feature set"):
        Detector("dtc", "minutes")


def test_failed_clustered_runs_fall_back_to_unclustered_metrics(spark, odd_dir):
    result_df = experiments.run_experiment(spark, odd_dir)
    result = to_sorted_pandas(result_df, *MODEL_KEY_COLUMNS)
    assert_counts_valid_days(result, odd_dir)
    assert (result.groupby("meter_id").size() == 6).all()
    clustered, unclustered = (
        result[result.clustering == name].reset_index() for name in ("K-Means", "None")
    )
    cluster_metrics = to_sorted_pandas(
        experiments.evaluate_clustered_trees(spark, odd_dir), "meter_id"
    )
    failed = (
        cluster_metrics.dtc_acc.map(lambda values: np.isnan(values).any())
        .repeat(3)
        .to_numpy()
    )
    assert (
        failed.any()
        and (clustered.used_fallback == failed).all()
        and not unclustered.used_fallback.any()
    )
    np.testing.assert_array_equal(
        clustered[failed][METRIC_NAMES], unclustered[failed][METRIC_NAMES]
    )

    single_run_df = experiments.run_experiment(
        spark, odd_dir, clustering="K-Means", classification="Random Forest"
    )
    assert_same_rows(
        single_run_df,
        result_df.where("clustering = 'K-Means' AND classification = 'Random Forest'"),
    )


def test_rerun_upserts_only_matching_rows(spark, tiny_dir, tmp_path):
    before = to_sorted_pandas(
        experiments.run_experiment(spark, tiny_dir, str(tmp_path), clustering="None"),
        *MODEL_KEY_COLUMNS,
    )
    meter = before.meter_id[before.n_days.idxmax()]
    rerun_df = experiments.run_experiment(
        spark, tiny_dir, str(tmp_path), meter, "None", "Decision Tree", seed=1
    )
    changed = before.loc[
        before.compare(to_sorted_pandas(rerun_df, *MODEL_KEY_COLUMNS)).index
    ]
    assert changed[MODEL_KEY_COLUMNS].values.tolist() == [
        [meter, "None", "Decision Tree"]
    ]


def test_readings_to_metrics(spark, data_dir):
    result = to_sorted_pandas(
        experiments.readings_to_metrics(spark, data_dir), "meter_id", "model"
    )
    expected = run_sql(f"{VALID_DAY_YIELD} ORDER BY meter_id", data_dir).to_pandas()
    assert result.meter_id.tolist() == expected.meter_id.repeat(3).tolist()
    assert result.n_days.tolist() == expected.n_valid.repeat(3).tolist()
    assert result[result.n_days == 0][METRIC_NAMES].isna().all(axis=None)
    assert (
        result[result.n_days >= 40].groupby("model")[METRIC_NAMES].mean() > 0.8
    ).all(axis=None)


def test_stages_are_rebuilt_after_same_size_input_overwrite(spark, tmp_path):
    part_file = tmp_path / "coded_readings" / "part.parquet"
    part_file.parent.mkdir()
    file_sizes = set()
    for meter in (1, 2):
        pq.write_table(
            odd_tables.to_arrow_table(
                "coded_readings", [(meter, 25001, 1.0, "File1.txt", 1)]
            ),
            part_file,
        )
        file_sizes.add(part_file.stat().st_size)
        assert (
            experiments.readings_to_metrics(spark, str(tmp_path), f"{tmp_path}/out")
            .first()
            .meter_id
            == meter
        )
    assert len(file_sizes) == 1


def test_stages_resume_after_interruption(
    spark, tiny_dir, odd_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    expected_df = experiments.readings_to_metrics(spark, tiny_dir)
    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(steps, "evaluate_meters", raise_interrupted)
        experiments.readings_to_metrics(spark, tiny_dir, output_dir)
    expected_df.limit(1).write.parquet(f"{output_dir}/results")

    with monkeypatch.context() as patch:
        patch.setattr(resampling, "daily_profiles", raise_interrupted)
        assert_same_rows(
            experiments.readings_to_metrics(spark, tiny_dir, output_dir), expected_df
        )

    new_input_result_df = experiments.readings_to_metrics(spark, odd_dir, output_dir)
    assert_same_rows(
        new_input_result_df, experiments.readings_to_metrics(spark, odd_dir)
    )
