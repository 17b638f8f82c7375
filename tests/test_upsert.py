"""Tests that a keyed upsert merges and writes after a single shuffle and stores the same rows as an unkeyed upsert."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, least, lit, trunc, when

from meterlens.plans import ingest, streams
from meterlens.scaling import limits, placement
from meterlens.sources.upsert import UpsertTable, merge_on
from tests.support import assert_same_rows, plans_written_to


@pytest.mark.parametrize(
    "job", [streams.stream_hourly_means, ingest.merge_late_deliveries]
)
def test_existing_rows_and_changes_are_shuffled_once_per_batch(
    spark, odd_dir, tmp_path, as_if_large, job
):
    with plans_written_to(tmp_path / "rows") as plans:
        job(spark, odd_dir, str(tmp_path))
    assert len(plans) > 1
    for plan in plans:
        after_merge, _, before_merge = plan.partition("FullOuter")
        assert (before_merge.count(" Exchange "), after_merge.count(" Exchange ")) == (
            2,
            0,
        )


def test_keyed_upsert_matches_unkeyed_for_null_keys_duplicate_keys_and_empty_batches(
    spark, tmp_path
):
    merge_keys = ("meter_id", "day")
    day = date(2009, 9, 7)
    later_day = date(2009, 11, 2)
    edge_cases = [
        (None, day, 1),
        (1, None, 2),
        (None, None, 4),
        (2, day, 8),
        (2, day, 16),
        (3, day, None),
        (4, day, 32),
    ]
    batches = [
        spark.createDataFrame(rows, "meter_id bigint, day date, n int")
        for rows in (
            [],
            [*edge_cases, (4, later_day, 64)],
            [],
            [*edge_cases, (5, day, 128)],
        )
    ]
    merge = merge_on(merge_keys, lambda old, new: old.withField("n", old.n + new.n))
    keyed_table = UpsertTable(
        spark, f"{tmp_path}/keyed", batches[0].schema, trunc("day", "week"), merge_keys
    )
    unkeyed_table = UpsertTable(
        spark, f"{tmp_path}/plain", batches[0].schema, trunc("day", "week")
    )
    for changes in batches:
        keyed_table.upsert(changes, merge)
        unkeyed_table.upsert(changes, merge)
        assert_same_rows(keyed_table.read(), unkeyed_table.read())
    assert Counter(row.meter_id for row in keyed_table.read().collect()) == {
        None: 4,
        1: 2,
        2: 4,
        3: 1,
        4: 2,
        5: 1,
    }


def test_upsert_splits_skewed_partition_and_writes_one_file_per_small_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(limits, "_MAX_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(placement, "_MIN_ROWS_TO_SPLIT", 100)
    df = spark.range(8003).selectExpr("1000L AS meter_id", "id AS step", "1D AS power")
    merge_keys = ("meter_id", "step")
    is_updated = col("step") < 4
    table = UpsertTable(
        spark, str(tmp_path), df.schema, least("step", lit(3)), merge_keys
    )
    table.upsert(df, merge_on(merge_keys))
    table.upsert(
        df.filter(is_updated).withColumn("power", lit(2.0)), merge_on(merge_keys)
    )
    files = list(tmp_path.glob("rows/side=1/*/*.parquet"))
    assert sorted(Counter(path.parent for path in files).values())[:-1] == [1, 1, 1]
    assert max(pq.read_metadata(path).num_rows for path in files) < 600
    assert_same_rows(
        table.read(), df.withColumn("power", when(is_updated, 2.0).otherwise(1.0))
    )


def test_plan_tasks_respects_row_and_group_limits():
    group_sizes = dict(
        enumerate(
            [5_000_001, 1_000_001, 1_000_000, 600_000, 400_000, 300_000, *[1] * 50]
        )
    )
    rows_per_task = Counter()
    groups_per_task = Counter()
    for group, task_ids in placement.plan_tasks(group_sizes, 1_000_000).items():
        rows_per_task.update(
            dict.fromkeys(task_ids, group_sizes[group] / len(task_ids))
        )
        groups_per_task.update(task_ids)
    assert rows_per_task.total() == pytest.approx(sum(group_sizes.values()), abs=0.1)
    assert max(rows_per_task.values()) <= 1_000_000
    assert max(groups_per_task.values()) == placement.MAX_GROUPS_PER_TASK


def test_target_rows_per_task_uses_default_parallelism_and_is_capped_for_large_batches(
    spark,
):
    assert (
        placement.target_rows_per_task(
            spark, 1000 * spark.sparkContext.defaultParallelism
        )
        == 1000
    )
    assert (
        placement.target_rows_per_task(spark, 10**9)
        == placement.target_rows_per_task(spark, 10**12)
        == 1_000_000
    )
