"""Tests for k-means clustering and PCA against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from meterlens.learners import kmeans
from meterlens.models import centres, pooled_pca
from meterlens.models.clustering import (
    fit_best_models,
    assign_day_clusters,
    sweep_k_for_fleet,
)
from meterlens.plans import clustering
from meterlens.plans.inputs import load_day_features
from meterlens.plans.inputs_sql import SAVED_CENTROIDS
from meterlens.scaling.fits import fit_pooled
from meterlens.scaling.groups import Groups
from meterlens.sources.tables import load_table
from meterlens.storage import materialize
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    day_features,
    to_sorted_pandas,
    load_labelled_features,
    pairwise_silhouette,
    run_sql,
    squared_distances,
)


def make_days_df(spark, points: np.ndarray, **columns: np.ndarray) -> DataFrame:
    return spark.createDataFrame(pa.table({"features": points.tolist(), **columns}))


def group_points_by_meter(days: pd.DataFrame) -> dict[str, np.ndarray]:
    return {meter: np.stack(rows.features) for meter, rows in days.groupby("meter_id")}


def assign_clusters(points: np.ndarray, centroids) -> np.ndarray:
    return squared_distances(points, np.stack(centroids)).argmin(axis=1)


def cost(points: np.ndarray, centroids) -> float:
    return squared_distances(points, np.stack(centroids)).min(axis=1).sum()


def update_centroids(points: np.ndarray, centroids) -> list[np.ndarray]:
    labels = assign_clusters(points, centroids)
    return [
        points[labels == i].mean(axis=0) if i in labels else centroid
        for i, centroid in enumerate(centroids)
    ]


def compute_principal_components(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    variances, eigenvectors = np.linalg.eigh(np.cov(points.T))
    return variances[::-1], eigenvectors[:, ::-1][:, :10]


def test_saved_models_reproduce_cluster_sizes_and_silhouette(
    spark, varied_dir, tmp_path
):
    models_df = clustering.cluster_meters(spark, varied_dir, str(tmp_path))
    models = to_sorted_pandas(models_df, "meter_id")
    points_by_meter = group_points_by_meter(day_features(varied_dir))
    assignments = to_sorted_pandas(
        centres.assign(load_day_features(spark, varied_dir), models_df), "row_no"
    )
    assert models.meter_id.tolist() == list(points_by_meter)
    for model in models.itertuples():
        points = points_by_meter[model.meter_id]
        labels = assign_clusters(points, model.centres)
        assert model.n_days == len(points) and model.k <= len(np.unique(points, axis=0))
        assert model.n_per_k.tolist() == np.bincount(labels, minlength=model.k).tolist()
        assert model.silhouette == pytest.approx(pairwise_silhouette(points, labels))
        assert (model.k == 1) == (model.silhouette == 0)
        assert (
            assignments.cluster_no[assignments.meter_id == model.meter_id].tolist()
            == labels.tolist()
        )
    assert models.silhouette[models.n_days >= 60].mean() > 0.7


def test_recovers_true_k_on_synthetic_data(spark, odd_dir):
    k = (
        to_sorted_pandas(clustering.cluster_meters(spark, odd_dir), "meter_id")
        .set_index("meter_id")
        .k
    )
    assert k[["regular", "two kinds", "stuck", "one day"]].tolist() == [3, 2, 1, 1]


def test_sweep_covers_every_feasible_k_and_converges(spark, varied_dir):
    sweep = to_sorted_pandas(
        clustering.kmeans_sweep(spark, varied_dir), "meter_id", "k"
    )
    next_iteration_cost = 0.0
    for meter, points in group_points_by_meter(day_features(varied_dir)).items():
        rows = sweep[sweep.meter_id == meter]
        assert rows.k.tolist() == list(
            range(2, min(7, len(np.unique(points, axis=0))) + 1)
        )
        for row in rows.itertuples():
            assert row.cost == pytest.approx(cost(points, row.centres))
            assert row.silhouette == pytest.approx(
                pairwise_silhouette(points, assign_clusters(points, row.centres))
            )
            assert row.is_best == (row.Index == rows.silhouette.idxmax())
            next_iteration_cost += cost(points, update_centroids(points, row.centres))
    assert next_iteration_cost > 0.995 * sweep.cost.sum()


def test_cluster_assignments_reproduce_silhouette(spark, varied_dir):
    result = to_sorted_pandas(clustering.attach_clusters(spark, varied_dir), "row_no")
    days = day_features(varied_dir)
    np.testing.assert_array_equal(
        np.stack(result.power), np.stack(days.features)[:, :24]
    )
    for meter, points in group_points_by_meter(days).items():
        rows = result[result.meter_id == meter]
        labels = rows.cluster_no.to_numpy()
        centroids = [points[labels == i].mean(axis=0) for i in range(rows.k.iloc[0])]
        assert (assign_clusters(points, centroids) == labels).mean() >= 0.99
        np.testing.assert_allclose(rows.silhouette, pairwise_silhouette(points, labels))


@pytest.mark.parametrize("on_components", [False, True])
def test_labels_do_not_depend_on_row_order(spark, tiny_dir, on_components):
    days_df = load_day_features(spark, tiny_dir)
    orderings = (
        Groups.of(df, ["meter_id"])
        for df in (days_df, materialize(days_df.repartition(7)))
    )
    assert_same_rows(
        *(
            assign_day_clusters(groups, on_components=on_components).rows()
            for groups in orderings
        )
    )


def test_mixed_days_are_counted_by_label(spark, varied_dir):
    result = to_sorted_pandas(
        clustering.cluster_mixed_days(spark, varied_dir), "meter_id"
    )
    days = load_labelled_features(varied_dir)
    assert set(result.meter_id) == set(days.meter_id)
    for row in result.itertuples():
        meter_days = days[days.meter_id == row.meter_id]
        labels = assign_clusters(np.stack(meter_days.features), row.centres)
        is_tampered = meter_days.true_label.to_numpy() == 1
        assert (row.n_normal, row.n_tampered) == (
            (~is_tampered).sum(),
            is_tampered.sum(),
        )
        assert (
            row.normal_per_k.tolist()
            == np.bincount(labels[~is_tampered], minlength=row.k).tolist()
        )
        assert (
            row.tampered_per_k.tolist()
            == np.bincount(labels[is_tampered], minlength=row.k).tolist()
        )
        assert row.silhouette == pytest.approx(
            pairwise_silhouette(np.stack(meter_days.features), labels)
        )


def test_fleet_cluster_metrics_match_reference(spark, tiny_dir):
    result = to_sorted_pandas(
        clustering.cluster_fleet_days(spark, tiny_dir), "k", "cluster_no"
    )
    points = np.stack(day_features(tiny_dir).features)
    assert list(zip(result.k, result.cluster_no)) == [
        (k, i) for k in range(2, 8) for i in range(k)
    ]
    assert (result.total_days == len(points)).all()
    assert (result.is_best == (result.k == result.k[result.silhouette.idxmax()])).all()
    for k, rows in result.groupby("k"):
        distances = squared_distances(points, np.stack(rows.centre))
        labels = distances.argmin(axis=1)
        assert rows.n_days.tolist() == np.bincount(labels, minlength=k).tolist()
        np.testing.assert_allclose(
            rows.cost, np.bincount(labels, distances.min(axis=1), k)
        )
        np.testing.assert_allclose(rows.silhouette, pairwise_silhouette(points, labels))
        assert (
            cost(points, update_centroids(points, rows.centre)) > 0.99 * rows.cost.sum()
        )


def test_fleet_cluster_quality_is_comparable_to_mllib(spark, sample_dir):
    points = np.stack(day_features(sample_dir).features)
    for row in to_sorted_pandas(
        sweep_k_for_fleet(load_day_features(spark, sample_dir).repartition(3), max_k=4),
        "k",
    ).itertuples():
        clustered_df = make_days_df(
            spark, points, prediction=assign_clusters(points, row.centres)
        )
        clustered_df = clustered_df.withColumn("features", array_to_vector("features"))
        assert row.cost == pytest.approx(cost(points, row.centres))
        assert cost(points, update_centroids(points, row.centres)) > 0.999 * row.cost
        assert row.silhouette == pytest.approx(
            ClusteringEvaluator().evaluate(clustered_df)
        )
        assert (
            row.cost
            < 1.05
            * KMeans(k=row.k, seed=1)
            .fit(clustered_df.drop("prediction"))
            .summary.trainingCost
        )


def test_best_pooled_model_converges_without_cluster_structure(spark):
    points = np.random.default_rng(0).normal(size=(20_000, 4))
    model = fit_pooled(
        make_days_df(spark, points), kmeans.fit_best_clustering(seed=42, max_k=3)
    )
    assert (
        assign_clusters(points, update_centroids(points, model.centres))
        == assign_clusters(points, model.centres)
    ).mean() > 0.995


def test_rare_outliers_form_separate_cluster(spark):
    level_expr = "IF(id % 10000 = 0, 100, id % 3)"
    days_df = spark.range(150_000).selectExpr(
        "'large' AS meter_id", f"array({level_expr} + hash(id) / 2e10, 1D) AS features"
    )
    model = fit_best_models(Groups.of(days_df, ["meter_id"]), max_k=4).first()
    assert 15 in model.n_per_k and model.silhouette > 0.99
    assert all(
        15 in row.n_per_k for row in sweep_k_for_fleet(days_df, max_k=4).collect()
    )


def test_extreme_values_preserve_magnitude(spark):
    points = np.vstack([np.random.default_rng(0).random((50, 28)), np.full(28, 1e200)])
    days_df = make_days_df(spark, points, meter_id=["only"] * len(points))
    projected = days_df.select(
        pooled_pca.projection(pooled_pca.fit(days_df))
    ).collect()[-1][0]
    assert projected[0] == pytest.approx(28**0.5 * 1e200)
    assert (
        np.max(fit_best_models(Groups.of(days_df, ["meter_id"])).first().centres)
        == 1e200
    )


def test_pca_is_numerically_stable_with_large_offset(spark):
    points = np.random.default_rng(0).normal(size=(500, 28)) * np.arange(1, 29) + 1e9
    pca_model = pooled_pca.fit(make_days_df(spark, points).repartition(3))
    np.testing.assert_allclose(
        pca_model.variances, compute_principal_components(points)[0], rtol=1e-9
    )


def test_fleet_sweep_caps_k_at_distinct_day_count(spark):
    levels = [0.0] * 500 + [1e6, 1.0, 1e-3]
    days_df = spark.createDataFrame(
        [(i, [level, 1.0]) for i, level in enumerate(levels)], ["row_no", "features"]
    )
    assert to_sorted_pandas(sweep_k_for_fleet(days_df), "k").k.tolist() == [2, 3, 4]


def test_pca_matches_covariance_eigendecomposition(spark, data_dir):
    points = np.stack(day_features(data_dir).features)
    variances, _ = compute_principal_components(points)
    components = to_sorted_pandas(
        clustering.pca_components(spark, data_dir), "component_no"
    )
    loadings = np.stack(components.loadings).T
    assert components.component_no.tolist() == list(range(1, 11))
    np.testing.assert_allclose(components.variance, variances[:10], rtol=1e-6)
    np.testing.assert_allclose(
        components.variance_share, variances[:10] / variances.sum(), rtol=1e-6
    )
    np.testing.assert_allclose(
        np.cov(points.T) @ loadings, loadings * variances[:10], atol=1e-9
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(10), atol=1e-9)

    projected = to_sorted_pandas(clustering.pca_features(spark, data_dir), "row_no")
    np.testing.assert_allclose(
        np.abs(np.stack(projected.projection)), np.abs(points @ loadings), atol=1e-6
    )
    np.testing.assert_allclose(
        projected.projection_length, np.linalg.norm(points @ loadings, axis=1)
    )


@pytest.mark.parametrize("n_copies", [1, 3])
def test_pca_handles_zero_variance(spark, tmp_path, n_copies):
    rows = [
        (i, "only", pd.Timestamp("2016-01-01").date(), odd_tables.RAMP_PROFILE)
        for i in range(n_copies)
    ]
    input_dir = odd_tables.write(
        tmp_path, {"day_profiles": odd_tables.to_arrow_table("day_profiles", rows)}
    )
    components = to_sorted_pandas(
        clustering.pca_components(spark, input_dir), "component_no"
    )
    assert components.variance.tolist() == ([0.0] * 10 if n_copies > 1 else [])
    assert components.variance_share.isna().all()
    assert clustering.pca_features(spark, input_dir).count() == (
        n_copies if n_copies > 1 else 0
    )
    assert [
        tuple(row) for row in clustering.cluster_meters_pca(spark, input_dir).collect()
    ] == [("only", n_copies, 1, 0.0, [n_copies])]


def test_clustering_on_fleet_pca_features(spark, odd_dir):
    days = day_features(odd_dir)
    assignments = to_sorted_pandas(clustering.attach_clusters(spark, odd_dir), "row_no")
    result = to_sorted_pandas(
        clustering.cluster_meters_pca(spark, odd_dir), "meter_id"
    ).set_index("meter_id")
    assert (
        result.n_per_k.map(sum).to_dict()
        == result.n_days.to_dict()
        == days.groupby("meter_id").size().to_dict()
    )
    points = np.stack(days.features)
    is_regular = days.meter_id == "regular"
    projected = (points @ compute_principal_components(points)[1])[is_regular]
    expected = pairwise_silhouette(
        projected, assignments.cluster_no[is_regular].to_numpy()
    )
    assert result.silhouette["regular"] == pytest.approx(expected)


def test_refit_matches_twenty_lloyd_iterations(spark, varied_dir, tmp_path):
    result = to_sorted_pandas(
        clustering.refit_saved_models(spark, varied_dir, str(tmp_path)),
        "meter_id",
        "cluster_no",
    )
    saved_centroids = run_sql(
        f"{SAVED_CENTROIDS} ORDER BY 1, 2", varied_dir
    ).to_pandas()
    points_by_meter = group_points_by_meter(day_features(varied_dir))
    assert list(zip(result.meter_id, result.cluster_no)) == list(
        zip(saved_centroids.meter_id, saved_centroids.cluster_no)
    )
    for meter, rows in result.groupby("meter_id"):
        points = points_by_meter.get(meter, np.empty((0, 28)))
        expected = saved_centroids.centre[rows.index].tolist()
        for _ in range(20):
            labels = assign_clusters(points, expected)
            expected = update_centroids(points, expected)
        np.testing.assert_allclose(np.stack(rows.centre), expected, atol=1e-12)
        assert rows.n_days.tolist() == np.bincount(labels, minlength=len(rows)).tolist()

    passthrough_df = (
        spark.read.parquet(f"{tmp_path}/cluster_models")
        .where("n_per_k IS NULL")
        .drop("n_per_k")
    )
    assert_same_rows(
        passthrough_df,
        load_table(spark, varied_dir, "saved_models").where(~centres.is_valid_model()),
    )


def test_refitted_models_are_usable_by_downstream_jobs(spark, tiny_dir, tmp_path):
    path = f"{tmp_path}/cluster_models"
    clustering.refit_saved_models(spark, tiny_dir, str(tmp_path))
    refitted_df = clustering.refit_saved_models(
        spark, tiny_dir, str(tmp_path), models_path=path
    ).where("n_days > 0")
    assigned_df = clustering.assign_saved_clusters(spark, tiny_dir, path).dropna(
        subset="cluster_no"
    )
    sizes_df = (
        assigned_df.groupBy("meter_id", "cluster_no")
        .count()
        .withColumnRenamed("count", "n_days")
    )
    assert_same_rows(sizes_df, refitted_df.drop("centre"))


@pytest.mark.parametrize("max_k", [3, 9])
def test_max_k_is_configurable(spark, odd_dir, max_k):
    for job in (clustering.kmeans_sweep, clustering.cluster_fleet_days):
        assert set(to_sorted_pandas(job(spark, odd_dir, max_k=max_k), "k").k) == set(
            range(2, max_k + 1)
        )
