"""Test that per-meter results are identical under single-task and distributed execution."""

import pytest

from meterlens.models.clustering import fit_best_models
from meterlens.models.detectors import Detector, fit_and_score
from meterlens.plans.catalog import discover_jobs
from meterlens.scaling import groups
from meterlens.scaling.limits import MAX_GROUP_ROWS, MAX_TRAINING_ROWS
from tests import odd_tables
from tests.support import assert_same_rows, to_sorted_pandas, run_sql, settings

JOBS = discover_jobs()


def run_job_with_limits(
    spark,
    max_group_rows: int,
    job_name: str,
    data_dir: str,
    max_training_rows: int = 100_000,
):
    with settings(
        spark, {MAX_GROUP_ROWS: max_group_rows, MAX_TRAINING_ROWS: max_training_rows}
    ):
        return JOBS[job_name](spark, data_dir).toArrow()


def make_meter_groups(spark, n_meters: int) -> groups.Groups:
    """Build one group per meter, each with the same 60 labelled days."""
    days_df = spark.range(60 * n_meters).selectExpr(
        "id div 60 AS meter_id", "id % 60 AS sample_id"
    )
    days_df = days_df.selectExpr(
        "*", "sample_id % 5 > 0 AS is_train", "int(sample_id > 29) AS true_label"
    )
    samples_df = days_df.selectExpr("*", "array(double(sample_id), 1D) AS features")
    return groups.Groups.of(samples_df, ["meter_id"])


@pytest.mark.parametrize(
    "name",
    [
        "cluster_meters",
        "attach_clusters",
        "cluster_mixed_days",
        "refit_saved_models",
        "evaluate_mlp",
        "meter_tree_predictions",
        "routed_cluster_predictions",
        "score_new_days",
    ],
)
def test_edge_case_results_unchanged_with_one_row_group_limit(spark, odd_dir, name):
    in_task_result = run_job_with_limits(spark, 100_000, name, odd_dir)
    assert in_task_result.num_rows > 0
    assert_same_rows(run_job_with_limits(spark, 1, name, odd_dir), in_task_result)


@pytest.mark.parametrize(
    "name",
    [
        "kmeans_sweep",
        "evaluate_trees",
        "evaluate_clustered_trees_pca",
        "rank_suspect_meters",
    ],
)
def test_typical_results_unchanged_with_fifty_row_group_limit(spark, tiny_dir, name):
    assert_same_rows(
        run_job_with_limits(spark, 50, name, tiny_dir),
        run_job_with_limits(spark, 100_000, name, tiny_dir),
    )


@pytest.mark.parametrize("name", ["meter_tree_predictions", "score_new_days"])
def test_training_row_limit_samples_consistently_and_scores_all_rows(
    spark, tiny_dir, name
):
    uncapped = run_job_with_limits(spark, 100_000, name, tiny_dir)
    capped = run_job_with_limits(spark, 100_000, name, tiny_dir, 20)
    assert_same_rows(run_job_with_limits(spark, 50, name, tiny_dir, 20), capped)
    assert (
        capped.num_rows == uncapped.num_rows
        and capped["score"].sort() != uncapped["score"].sort()
    )


def test_invalid_and_holdout_rows_do_not_affect_training(spark, tiny_dir, tmp_path):
    padded_sql = """
        FROM labelled_days
        UNION ALL SELECT * REPLACE (-sample_id - 1 AS sample_id, NULL AS power) FROM labelled_days
        UNION ALL SELECT * REPLACE (-sample_id - 1 AS sample_id, DATE '2016-08-01' AS profile_day) FROM labelled_days"""
    padded_dir = odd_tables.write(
        tmp_path, {"labelled_days": run_sql(padded_sql, tiny_dir)}
    )
    with settings(spark, {MAX_GROUP_ROWS: 400}):
        predictions_df = JOBS["meter_tree_predictions"](spark, padded_dir).where(
            "sample_id >= 0"
        )
        assert_same_rows(
            predictions_df, JOBS["meter_tree_predictions"](spark, tiny_dir)
        )


@pytest.mark.parametrize(
    "fit",
    [
        lambda meters: fit_best_models(meters, max_k=2),
        lambda meters: fit_and_score(meters, [Detector("dtc")]),
    ],
)
def test_spark_job_count_does_not_scale_with_oversized_meter_count(spark, request, fit):
    sc, job_counts = spark.sparkContext, []
    for n_meters in (1, 20):
        sc.setJobGroup(f"{request.node.name} {n_meters}", "large meters")
        with settings(spark, {MAX_GROUP_ROWS: 50}):
            assert (
                to_sorted_pandas(
                    fit(make_meter_groups(spark, n_meters)), "meter_id"
                ).meter_id.nunique()
                == n_meters
            )
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"{request.node.name} {n_meters}"))
        )
    assert job_counts[1] <= job_counts[0] + 2


def test_batching_oversized_meters_preserves_results(spark, monkeypatch):
    expected = fit_best_models(make_meter_groups(spark, 5), max_k=2).toArrow()
    monkeypatch.setattr(groups, "GROUPS_AT_ONCE", 3)
    with settings(spark, {MAX_GROUP_ROWS: 50}):
        assert_same_rows(
            fit_best_models(make_meter_groups(spark, 5), max_k=2), expected
        )
