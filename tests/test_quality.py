"""Test AUC metrics against known values and MLlib, and check the error bounds of the approximate jobs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from meterlens.learners import curves
from meterlens.operators import quality
from meterlens.plans import profiles, readings
from meterlens.plans.inputs_sql import VALID_DAYS
from meterlens.plans.quality import approx_fleet_curve_areas
from meterlens.plans.quality_sql import FLEET_CURVE_AREAS
from meterlens.plans.readings_sql import EXACT_ACTIVE_METERS
from tests.support import to_sorted_pandas, run_sql


def make_scored_df(spark, scores, labels) -> DataFrame:
    return spark.createDataFrame(
        pd.DataFrame({"model": "m", "score": scores, "true_label": labels})
    )


@pytest.mark.parametrize(
    ("scores", "labels", "expected"),
    [
        (
            [0.9, 0.8, 0.8, 0.6, 0.4, 0.4, 0.3, 0.1],
            [1, 1, 0, 1, 0, 0, 1, 0],
            (0.75, 0.71875, 0.769345),
        ),
        ([0.9, 0.9, 0.1], [1, 0, 1], (1 / 3, 0.25, 0.541667)),
        ([0.5, 0.5], [1, 0], (0.5, 0.5, 0.5)),
        ([0.9, 0.2], [1, 1], (0.5, None, None)),
    ],
)
def test_group_metrics_match_known_values(spark, scores, labels, expected):
    row = quality.compute_group_metrics(
        make_scored_df(spark, scores, labels), ["model"]
    ).first()
    assert (row.accuracy, row.auroc, row.auprc) == pytest.approx(expected, abs=1e-6)


def test_auc_metrics_match_mllib(spark, as_if_large):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=2000)
    scores = (rng.integers(200, size=2000) + 60 * labels) / 260
    scored_df = make_scored_df(spark, scores, labels)
    metrics = quality.compute_group_metrics(scored_df, ["model"]).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="true_label", numBins=0
    )
    assert metrics.auroc == pytest.approx(
        evaluator.setMetricName("areaUnderROC").evaluate(scored_df)
    )
    assert metrics.auprc == pytest.approx(
        evaluator.setMetricName("areaUnderPR").evaluate(scored_df)
    )
    assert curves.compute_auc_metrics(labels, scores) == pytest.approx(
        (metrics.auroc, metrics.auprc)
    )


def test_approx_auc_within_tolerance(spark, data_dir):
    estimated = to_sorted_pandas(approx_fleet_curve_areas(spark, data_dir), "model")
    exact = run_sql(f"{FLEET_CURVE_AREAS} ORDER BY model", data_dir).to_pandas()
    pd.testing.assert_frame_equal(estimated, exact, rtol=0, atol=0.005)


@pytest.mark.parametrize(
    "score",
    [
        pytest.param("noise + 0.5 * true_label * other_noise", id="overlapping"),
        pytest.param("1e9 + (noise + 0.2 * true_label) / 1000", id="crowded"),
        pytest.param("least(noise + 0.3 * true_label, 0.99)", id="tied at the top"),
    ],
)
@pytest.mark.parametrize("one_in", [2, 30])
def test_approx_auc_within_tolerance_on_edge_case_score_distributions(
    spark, score, one_in
):
    df = spark.range(300_000, numPartitions=4).selectExpr(
        "'m' AS model",
        f"int(id % {one_in} = 0) AS true_label",
        "rand(1) AS noise",
        "rand(9) AS other_noise",
    )
    df = df.selectExpr("*", f"double({score}) AS score")
    estimated = quality.estimate_curve_areas(df, ["model"]).first()
    exact = quality.compute_pooled_metrics(df, ["model"]).first()
    assert (estimated.auroc, estimated.auprc) == pytest.approx(
        (exact.auroc, exact.auprc), abs=0.001
    )


def test_approx_active_meters_within_tolerance(spark, data_dir):
    estimated = to_sorted_pandas(
        readings.approx_active_meters(spark, data_dir), "profile_day"
    )
    exact = run_sql(f"{EXACT_ACTIVE_METERS} ORDER BY 1", data_dir).to_pandas()
    pd.testing.assert_frame_equal(
        estimated[["profile_day", "n_rows"]], exact[["profile_day", "n_rows"]]
    )
    for column in ("active_meters", "meters_so_far"):
        assert (
            abs(estimated[column] - exact[column])
            <= np.maximum(2, 0.05 * exact[column])
        ).all()


def test_approx_quartiles_within_rank_error(spark, data_dir):
    estimated = to_sorted_pandas(
        profiles.approx_hourly_quartiles(spark, data_dir), "month_start", "hour_no"
    )
    days_pdf = run_sql(VALID_DAYS, data_dir).to_pandas()
    monthly_groups = days_pdf.power.groupby(
        days_pdf.profile_day.map(lambda day: day.replace(day=1))
    )
    power_by_month = {month: np.stack(power) for month, power in monthly_groups}
    assert len(estimated) == 24 * len(power_by_month)
    for row in estimated.itertuples():
        values = power_by_month[row.month_start][:, row.hour_no]
        assert row.n_days == len(values) and row.q25 <= row.q50 <= row.q75
        for quantile, estimate in {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}.items():
            assert (values < estimate).mean() <= quantile + 0.01 and (
                values <= estimate
            ).mean() >= quantile - 0.01
