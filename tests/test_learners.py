"""Test the in-task learners against their mathematical definitions and MLlib."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlens.learners import components, curves, kmeans, network, trees
from meterlens.learners.passes import Points, fit_locally
from meterlens.models.pooled_classifiers import fit_classifier, score
from meterlens.operators.samples import split_randomly
from meterlens.plans.inputs import load_labelled_samples
from tests.support import to_sorted_pandas, pairwise_auroc, pairwise_silhouette

# Use small integers so that ties and duplicate rows are common.
LABELLED_POINTS = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(0, 3)),
    min_size=1,
    max_size=25,
)
DETERMINISTIC_SETTINGS = settings(database=None, derandomize=True, deadline=None)

FIT_FUNCTIONS = {
    "dtc": lambda x, y: trees.fit_decision_trees([x], [y])[0],
    "rfc": lambda x, y: trees.fit_random_forest(x, y, seed=1),
    "gbt": lambda x, y: trees.fit_boosted_trees([x], [y])[0],
    "mlp": lambda x, y: network.fit_network(x, y, (60, 10), seed=1),
}


def run_kmeans_sweep_in_task(rows: list[tuple]) -> list[kmeans.Clustering]:
    return fit_locally(
        kmeans.sweep_k(seed=1),
        Points(np.array(rows, dtype=float), np.array([hash(row) for row in rows])),
    )


def weighted_gini(labels: np.ndarray) -> float:
    return len(labels) * labels.var() if len(labels) else 0.0


@DETERMINISTIC_SETTINGS
@given(LABELLED_POINTS)
def test_silhouette_matches_pairwise_definition(rows):
    points = np.array(rows, dtype=float)
    for result in run_kmeans_sweep_in_task(rows):
        assert result.silhouette == pytest.approx(
            pairwise_silhouette(points, kmeans.nearest_centre(points, result.centres))
        )


@DETERMINISTIC_SETTINGS
@given(LABELLED_POINTS)
def test_sweep_caps_k_at_distinct_row_count(rows):
    clusterings = run_kmeans_sweep_in_task(rows)
    assert [len(result.centres) for result in clusterings] == list(
        range(1, min(7, len(set(rows))) + 1)
    )
    assert all(
        result.sizes.sum() == len(rows) and result.sizes.all() for result in clusterings
    )
    assert kmeans.select_best_clustering(clusterings).silhouette >= 0


@DETERMINISTIC_SETTINGS
@given(LABELLED_POINTS)
def test_root_split_minimises_gini_impurity(rows):
    x = np.array(rows, dtype=float)[:, :2]
    y = np.array(rows)[:, 2] % 2.0
    (tree,) = trees.fit_decision_trees([x], [y])
    right_mask = x[:, tree.feature[0, 0]] > tree.threshold[0, 0]
    min_gini = min(
        weighted_gini(y[column > split]) + weighted_gini(y[column <= split])
        for column in x.T
        for split in column
    )
    assert weighted_gini(y[right_mask]) + weighted_gini(
        y[~right_mask]
    ) == pytest.approx(min_gini)
    assert tree.probability(x).mean() == pytest.approx(y.mean())


def test_empty_cluster_keeps_its_centre():
    fit = kmeans.run_lloyd(np.array([[0.0], [99.0], [1.0]]), 20)
    centres, sizes = fit_locally(fit, Points(np.array([[0.0], [1.0], [4.0], [6.0]])))
    assert centres.tolist() == [[0.5], [99.0], [5.0]] and sizes.tolist() == [2, 0, 2]


def test_pca_components_are_uncorrelated_and_ordered_by_variance():
    x = np.random.default_rng(0).normal(size=(200, 28)) * np.arange(1, 29)
    expected = np.diag(np.linalg.eigvalsh(np.cov(x.T))[::-1][:10])
    np.testing.assert_allclose(np.cov(components.project(x).T), expected, atol=1e-9)


@pytest.mark.parametrize("model", FIT_FUNCTIONS)
def test_local_models_match_mllib_metrics_on_holdout_set(spark, sample_dir, model):
    samples_df = split_randomly(load_labelled_samples(spark, sample_dir), "sample_id")
    scored_pdf = to_sorted_pandas(
        score(
            fit_classifier(samples_df.where("is_train"), model, (60, 10)), samples_df
        ),
        "sample_id",
    )
    train_pdf = scored_pdf[scored_pdf.is_train]
    test_pdf = scored_pdf[~scored_pdf.is_train]
    local_model = FIT_FUNCTIONS[model](
        np.stack(train_pdf.features), train_pdf.true_label.to_numpy(dtype=float)
    )
    local_pdf = test_pdf.assign(
        score=local_model.probability(np.stack(test_pdf.features))
    )
    aurocs = [
        pairwise_auroc(pdf.true_label, pdf.score) for pdf in (local_pdf, test_pdf)
    ]
    accuracies = [
        ((pdf.score > 0.5) == pdf.true_label).mean() for pdf in (local_pdf, test_pdf)
    ]
    assert aurocs[0] == pytest.approx(aurocs[1], abs=0.02) and accuracies[
        0
    ] == pytest.approx(accuracies[1], abs=0.02)


@pytest.mark.parametrize("fit", [trees.fit_decision_trees, trees.fit_boosted_trees])
def test_batched_fit_matches_individual_fits(fit):
    rng = np.random.default_rng(0)
    xs = [rng.normal(size=(n_rows, 5)).round(1) for n_rows in (2, 7, 40, 300)]
    ys = [
        (x[:, 0] * x[:, 1] + rng.normal(size=len(x)) / 3 > 0).astype(float) for x in xs
    ]
    for x, y, batched_model in zip(xs, ys, fit(xs, ys), strict=True):
        (individual_model,) = fit([x], [y])
        np.testing.assert_equal(tuple(batched_model), tuple(individual_model))


@DETERMINISTIC_SETTINGS
@given(LABELLED_POINTS)
def test_auroc_matches_pairwise_definition(rows):
    scores = np.array(rows, dtype=float)[:, 0]
    labels = np.array(rows)[:, 2] % 2
    expected = (
        pairwise_auroc(pd.Series(labels), pd.Series(scores))
        if 0 < labels.mean() < 1
        else None
    )
    assert curves.compute_auc_metrics(labels, scores)[0] == pytest.approx(expected)
