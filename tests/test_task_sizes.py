"""Tests that task count grows with data volume while task size stays bounded."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from meterlens.operators import resampling
from meterlens.scaling import limits, tasks
from meterlens.scaling.limits import METER_BUCKETS
from meterlens.sources.upsert import UpsertTable, merge_on
from meterlens.streaming import jobs
from tests.support import assert_same_rows, settings

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("is_adaptive", [True, False])
def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path, is_adaptive):
    df = spark.range(0, 40_000, 1, 16).selectExpr(
        "1000L AS meter_id", "id AS hour", "sqrt(id) AS power"
    )
    table = UpsertTable(spark, str(tmp_path), df.schema)
    small_task_conf = {
        METER_BUCKETS: 1,
        AQE_ENABLED_KEY: is_adaptive,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, small_task_conf):
        table.upsert(df, lambda existing, changes: existing.unionByName(changes))
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        <= 10_000
    )
    assert_same_rows(table.read(), df)


def test_merge_task_count_scales_with_existing_rows(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(limits, "_MAX_ROWS_PER_TASK", 500)
    df = spark.range(8000).selectExpr("id AS meter_id", "0 AS task")
    table = UpsertTable(spark, str(tmp_path), df.schema)
    merge = merge_on(["meter_id"])
    with settings(spark, {METER_BUCKETS: 1}):
        table.upsert(df, merge)
    table.upsert(
        df.filter("meter_id = 1"),
        lambda *dfs: merge(*dfs).withColumn("task", spark_partition_id()),
    )
    task_sizes = [size for _, size in table.read().groupBy("task").count().collect()]
    assert sum(task_sizes) == 8000 and max(task_sizes) < 600


def test_large_micro_batch_is_aggregated_in_small_tasks(
    spark, tmp_path, monkeypatch, as_if_large
):
    readings = spark.range(0, 1200, 1, 12).selectExpr(
        "id % 100 AS meter_id",
        "timestamp_seconds(id * 18) AS ts",
        "double(id) AS power",
    )
    readings.write.parquet(f"{tmp_path}/in")
    hourly_means = resampling.hourly_means
    partition_counts = []

    def spy_hourly_means(batch):
        means = hourly_means(batch)
        partition_counts.append(
            (batch.rdd.getNumPartitions(), means.rdd.getNumPartitions())
        )
        return means

    monkeypatch.setattr(resampling, "hourly_means", spy_hourly_means)
    # The open cost makes each file count as 8 MB when Spark plans input partitions.
    with settings(spark, {"spark.sql.files.openCostInBytes": "8m"}):
        stream = spark.readStream.schema(readings.schema).parquet(f"{tmp_path}/in")
        result = jobs.upsert_hourly_means(stream, f"{tmp_path}/out")
    assert partition_counts[-1] == (12, 12)
    assert_same_rows(result, hourly_means(readings))


@pytest.mark.parametrize(
    ("own", "inside"),
    [
        (["1g", "2", "false"], ["8388608", "9", "true"]),
        (["1m", "50", "true"], ["1m", "50", "true"]),
    ],
)
def test_conf_overrides_only_reduce_task_size_and_are_reverted_on_failure(
    spark, own, inside
):
    conf_keys = [MAX_PARTITION_BYTES_KEY, SHUFFLE_PARTITIONS_KEY, AQE_ENABLED_KEY]
    with settings(spark, dict(zip(conf_keys, own))):
        with pytest.raises(InterruptedError), tasks.limit_split_size(
            spark
        ), tasks.ensure_shuffle_partitions(spark, 9):
            assert list(map(spark.conf.get, conf_keys)) == inside
            raise InterruptedError("stopped by the test")
        assert list(map(spark.conf.get, conf_keys)) == own
