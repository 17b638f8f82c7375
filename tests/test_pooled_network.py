"""Test that the faster NumPy MLP trainer used for large datasets produces the same model as MLlib."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from meterlens.learners import descent, wolfe
from meterlens.models import pooled_classifiers
from meterlens.models.pooled_classifiers import fit_classifier, score
from tests.support import assert_same_rows, settings


def make_samples_df(spark, n_rows: int):
    label_expr = "int(sin(id) * cos(id * 7) > 0.3 * sin(id * 13)) AS true_label"
    return spark.range(n_rows).selectExpr(
        "id AS sample_id", "array(sin(id), cos(id * 7), id % 5) AS features", label_expr
    )


def weights(model: PipelineModel) -> np.ndarray:
    return model.stages[0].weights.toArray()


@pytest.mark.parametrize(
    ("n_rows", "hidden"), [(50, ()), (2048, (5,)), (9001, (60, 10))]
)
def test_numpy_trainer_matches_mllib_weights(spark, monkeypatch, n_rows, hidden):
    # More iterations would amplify floating-point rounding differences.
    monkeypatch.setattr(descent, "MAX_ITERATIONS", 15)
    expected = weights(fit_classifier(make_samples_df(spark, n_rows), "mlp", hidden))
    monkeypatch.setattr(pooled_classifiers, "_MIN_ROWS_FOR_NUMPY", 0)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 700}):
        actual = weights(fit_classifier(make_samples_df(spark, n_rows), "mlp", hidden))
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-7)


def test_large_input_uses_numpy_trainer_and_model_is_deterministic_and_persistable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(descent, "MAX_ITERATIONS", 5)
    monkeypatch.delattr(pooled_classifiers, "_estimator")
    large_df = make_samples_df(spark, 100_000)
    small_df = make_samples_df(spark, 100)
    model, repartitioned_model = (
        fit_classifier(df, "mlp", (6,)) for df in (large_df, large_df.repartition(7))
    )
    np.testing.assert_array_equal(weights(model), weights(repartitioned_model))
    model.save(f"{tmp_path}/model")
    assert_same_rows(
        score(PipelineModel.load(f"{tmp_path}/model"), small_df), score(model, small_df)
    )


def test_weights_stay_finite_with_extreme_feature_values(spark, monkeypatch):
    monkeypatch.setattr(descent, "MAX_ITERATIONS", 5)
    samples_df = make_samples_df(spark, 300).union(
        spark.sql("SELECT -1L, array(1e300, -1e200, 0D), 1")
    )
    expected = weights(fit_classifier(samples_df, "mlp", (6,)))
    monkeypatch.setattr(pooled_classifiers, "_MIN_ROWS_FOR_NUMPY", 0)
    np.testing.assert_allclose(
        weights(fit_classifier(samples_df, "mlp", (6,))),
        expected,
        atol=1e-9,
        equal_nan=False,
    )


def test_minimise_converges_on_rosenbrock_function():
    def rosenbrock(point: np.ndarray) -> tuple[float, np.ndarray]:
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        )

    np.testing.assert_allclose(
        wolfe.minimise(rosenbrock, np.array([-1.2, 1.0]), 100, 1e-6), 1, atol=1e-5
    )


def test_minimise_stops_when_no_step_reduces_loss():
    assert wolfe.minimise(
        lambda point: (1.0, np.ones(2)), np.zeros(2), 100, 1e-6
    ).tolist() == [0, 0]
