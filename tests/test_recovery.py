"""Test failure recovery and idempotency: interrupted or rerun jobs must not lose or duplicate rows."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, udf

from meterlens.models import pooled_classifiers
from meterlens.operators.profiles import filter_complete_days, with_features
from meterlens.plans import ingest, results, streams, streams_sql
from meterlens.plans.ingest_sql import MERGE_LATE_DELIVERIES, PREPARE_PROFILES
from meterlens.plans.inputs import load_labelled_samples, load_profiles
from meterlens.plans.results_sql import OVERRIDE_METRICS
from meterlens.scaling.limits import METER_BUCKETS
from meterlens.sources import raw_files, upsert
from meterlens.sources.tables import load_table
from meterlens.streaming.replay import replay_table
from tests import odd_tables
from tests.support import assert_same_rows, run_sql, settings


@contextmanager
def stopping_before(batch: int) -> Iterator[None]:
    """Inject a failure after the given batch is written but before its commit marker, and expect the job to raise."""
    write_note = upsert.write_note

    def write_marker_or_fail(spark, path: str, text: str) -> None:
        if path.endswith(f"-{batch}"):
            raise InterruptedError("stopped by the test")
        write_note(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(upsert, "write_note", write_marker_or_fail)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield


@pytest.mark.parametrize("batch", [1, 10])
def test_merge_late_deliveries_resumes_after_failure(spark, odd_dir, tmp_path, batch):
    with stopping_before(batch):
        ingest.merge_late_deliveries(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        stored_df = ingest.merge_late_deliveries(spark, odd_dir, str(tmp_path))
        assert_same_rows(stored_df, run_sql(MERGE_LATE_DELIVERIES, odd_dir))


def test_uncommitted_batch_is_ignored_and_rewritten(spark, odd_dir, tmp_path):
    earlier_df = load_table(spark, odd_dir, "coded_readings").filter("delivery_no < 10")
    snapshot = ingest.apply_deliveries(earlier_df, str(tmp_path)).toArrow()
    committed_files = set(tmp_path.rglob("*.parquet"))
    with stopping_before(10):
        ingest.merge_late_deliveries(spark, odd_dir, str(tmp_path))
    for path in set(tmp_path.rglob("*.parquet")) - committed_files:
        path.write_text("cut short on purpose by the test")
    assert_same_rows(ingest.apply_deliveries(earlier_df, str(tmp_path)), snapshot)
    stored_df = ingest.merge_late_deliveries(spark, odd_dir, str(tmp_path))
    assert_same_rows(stored_df, run_sql(MERGE_LATE_DELIVERIES, odd_dir))


def test_late_reading_rewrites_only_its_week_and_bucket(spark, tmp_path):
    readings_df = spark.range(64 * 14).selectExpr(
        "id % 64 AS meter_id",
        "int(25001 + id div 64 * 100) AS slot_code",
        "1D AS power",
        "1 AS delivery_no",
    )
    with settings(spark, {METER_BUCKETS: 4}):
        ingest.apply_deliveries(readings_df, str(tmp_path))
    initial_files = set(tmp_path.rglob("*.parquet"))
    stored_df = ingest.apply_deliveries(
        readings_df.limit(1).withColumn("delivery_no", lit(2)), str(tmp_path)
    )
    (new_file,) = set(tmp_path.rglob("*.parquet")) - initial_files
    assert (
        len(initial_files) == 2 * 4 and pq.read_metadata(new_file).num_rows < 64 * 7 / 2
    )
    assert dict(stored_df.groupBy("n_readings").count().collect()) == {
        1: 64 * 14 - 1,
        2: 1,
    }


def test_metric_overrides_are_idempotent_and_handle_out_of_order_updates(
    spark, odd_dir, tmp_path
):
    results.override_metrics(spark, odd_dir, f"{tmp_path}/store")
    stale_tables = {
        "tree_results": run_sql("FROM tree_results", odd_dir),
        "metric_fixes": run_sql("FROM metric_fixes WHERE new_value = 0.99", odd_dir),
    }
    for input_dir in (odd_dir, odd_tables.write(tmp_path / "older", stale_tables)):
        stored_df = results.override_metrics(spark, input_dir, f"{tmp_path}/store")
        assert_same_rows(stored_df, run_sql(OVERRIDE_METRICS, odd_dir))


@pytest.mark.parametrize(
    ("name", "batch"),
    [
        ("stream_hourly_means", 1),
        ("stream_daily_profiles", 0),
        ("stream_profile_upsert", 1),
        ("stream_cluster_counts", 2),
    ],
)
def test_streams_resume_after_failure(spark, odd_dir, tmp_path, name, batch):
    job = getattr(streams, name)
    with stopping_before(batch):
        job(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            job(spark, odd_dir, str(tmp_path)),
            run_sql(getattr(streams_sql, name.upper()), odd_dir),
        )


def test_stream_picks_up_files_added_to_single_file_directory(spark, odd_dir, tmp_path):
    readings = run_sql("FROM coded_readings", odd_dir)
    table_dir = tmp_path / "coded_readings.parquet"
    table_dir.mkdir()
    for file_indices in ([0], [1, 2]):
        for file_index in file_indices:
            pq.write_table(readings[file_index::3], table_dir / f"{file_index}.parquet")
        means_df = streams.stream_hourly_means(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(means_df, run_sql(streams_sql.STREAM_HOURLY_MEANS, odd_dir))


def test_stream_rejects_resume_with_different_source_file(
    spark, odd_dir, tiny_dir, tmp_path
):
    replay_table(spark, odd_dir, "coded_readings", str(tmp_path))
    with pytest.raises(ValueError, match="new output"):
        streams.stream_hourly_means(spark, tiny_dir, str(tmp_path))


def test_invalid_rows_are_quarantined_exactly_once(spark, odd_dir, tmp_path):
    with stopping_before(1):
        streams.stream_profile_upsert(spark, odd_dir, str(tmp_path))
    streams.stream_profile_upsert(spark, odd_dir, str(tmp_path))
    reasons = [
        row.reason for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    ]
    n_total, n_valid = (
        run_sql(query, odd_dir).num_rows
        for query in ("FROM profile_csv_rows", PREPARE_PROFILES)
    )
    assert len(reasons) == n_total - n_valid
    assert set(reasons) == {
        "no_meter",
        "bad_date",
        "incomplete_day",
        "negative_or_zero_hours",
    }


def test_scoring_stream_reuses_model_and_processes_new_files_on_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    input_dir = odd_tables.write(
        tmp_path, {"labelled_days": run_sql("FROM labelled_days", odd_dir)}
    )
    day_profiles = run_sql("FROM day_profiles", odd_dir)
    source_dir = tmp_path / "day_profiles.parquet"
    model = pooled_classifiers.fit_classifier(
        load_labelled_samples(spark, odd_dir), "rfc"
    )
    expected_df = pooled_classifiers.score(
        model, with_features(filter_complete_days(load_profiles(spark, odd_dir)))
    )
    source_dir.mkdir()
    for file_index in range(3):
        pq.write_table(
            day_profiles.slice(file_index * 30, 30),
            source_dir / f"{file_index}.parquet",
        )
    streams.stream_score_days(spark, input_dir, f"{tmp_path}/out")

    pq.write_table(day_profiles.slice(90), source_dir / "late.parquet")
    monkeypatch.delattr(pooled_classifiers, "fit_classifier")
    scores_df = streams.stream_score_days(spark, input_dir, f"{tmp_path}/out")
    assert_same_rows(
        scores_df,
        expected_df.drop("features").withColumn("is_suspect", col("score") > 0.5),
    )


def test_scoring_stream_writes_exactly_once_after_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    input_dir = odd_tables.write(
        tmp_path, {"labelled_days": run_sql("FROM labelled_days", odd_dir)}
    )
    load_profiles(spark, odd_dir).repartition(9).write.parquet(
        f"{input_dir}/day_profiles"
    )
    expected = streams.stream_score_days(spark, input_dir).toArrow()
    original_score = pooled_classifiers.score
    failing_row_no = expected["row_no"][len(expected) // 2].as_py()

    @udf(returnType="boolean", useArrow=False)
    def inject_failure(row_no: int) -> bool:
        if row_no == failing_row_no:
            # Give the other tasks in the micro-batch time to finish writing their files.
            time.sleep(1)
            raise InterruptedError("stopped by the test")
        return True

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(
            pooled_classifiers,
            "score",
            lambda model, df: original_score(model, df).filter(
                inject_failure("row_no")
            ),
        )
        streams.stream_score_days(spark, input_dir, f"{tmp_path}/out")
    assert_same_rows(
        streams.stream_score_days(spark, input_dir, f"{tmp_path}/out"), expected
    )


def test_output_of_failed_task_attempt_is_ignored(spark, tmp_path):
    @udf(returnType="string", useArrow=False)
    def format_line_failing_once(meter_id: int) -> str:
        if meter_id == 49_999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")
        return f"{meter_id} 101 1.0"

    df = spark.range(50_000).withColumn("name", lit("File1.txt"))
    output_dirs = raw_files.write_lines(
        df, "name", format_line_failing_once("id"), str(tmp_path)
    )
    assert len(list(tmp_path.iterdir())) > len(output_dirs)
    assert_same_rows(
        raw_files.read_coded_files(spark, output_dirs).select("meter_id"),
        df.selectExpr("id AS meter_id"),
    )
