"""Scalability tests for large and skewed data: size thresholds, partitioning and physical plans."""

import inspect
import pkgutil
import subprocess
import sys
from datetime import date
from importlib import import_module
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from meterlens import learners, models, scaling, storage
from meterlens.models import forests
from meterlens.operators import resampling
from meterlens.plans import ingest
from meterlens.plans.catalog import discover_jobs
from meterlens.plans.inputs import load_day_features, load_valid_days_by_meter
from meterlens.plans.streams_sql import STREAM_CLUSTER_COUNTS
from meterlens.scaling import joins, limits, ordering
from meterlens.scaling.groups import GROUP, Groups
from meterlens.schemas import SCHEMAS
from meterlens.sources import profile_text
from meterlens.sources.tables import load_table, table_path
from tests.support import (
    assert_same_rows,
    to_sorted_pandas,
    get_physical_plan,
    run_sql,
    settings,
)

JOBS = discover_jobs()

NO_SHUFFLE_JOBS = [
    "decode_coded_readings",
    "decode_meter_readings",
    "validate_profiles",
    "profile_stats",
    "filter_profiles",
    "expand_hours",
    "latest_profiles",
    "unpivot_wide_profiles",
    "stack_profile_sources",
    "inject_theft",
    "assemble_features",
    "random_split",
    "assign_saved_clusters",
]
SINGLE_SHUFFLE_JOBS = [
    "resample_hourly",
    "resample_hourly_sum",
    "approx_hourly_quartiles",
    "hidden_energy_by_attack",
    "accuracy_per_meter",
    "area_under_roc",
]


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return 3,000 rows, with a third each under key 0 and the null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 + 1 END AS key"
    )


def get_group_sizes_and_execution_modes(groups: Groups) -> DataFrame:
    def count_local(group):
        return {"n_rows": [len(group)], "place": ["task"]}

    def count_distributed(df):
        return df.groupBy(GROUP).agg(
            count("*").alias("n_rows"), lit("cluster").alias("place")
        )

    return groups.apply(count_local, count_distributed, "n_rows bigint, place string")


def test_only_groups_within_size_limit_run_in_single_task(skewed, as_if_large):
    group_sizes = get_group_sizes_and_execution_modes(Groups.of(skewed, ["key"]))
    expected = skewed.groupBy("key").agg(count("*").alias("n_rows"))
    assert_same_rows(
        group_sizes,
        expected.selectExpr("*", "IF(n_rows = 1000, 'cluster', 'task') AS place"),
    )


@pytest.mark.parametrize("rows_per_batch", [1, 7, 10_000])
def test_subdivide_keeps_subgroups_intact_and_rechecks_sizes(
    spark, skewed, as_if_large, rows_per_batch
):
    def flag_local(group):
        return {"id": group["id"], "is_rare": group["id"].to_numpy() % 7 == 0}

    def flag_distributed(df):
        return df.withColumn("is_rare", col("id") % 7 == 0)

    expected = (
        flag_distributed(skewed)
        .groupBy("key", "is_rare")
        .agg(count("*").alias("n_rows"))
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        subgroups = Groups.of(skewed, ["key"]).subdivide(
            flag_local, flag_distributed, "id bigint, is_rare boolean", ["is_rare"]
        )
        group_sizes = get_group_sizes_and_execution_modes(subgroups).toArrow()
    assert_same_rows(
        group_sizes,
        expected.selectExpr("*", "IF(n_rows > 800, 'cluster', 'task') AS place"),
    )


def test_salting_keeps_hot_keys_within_group_size_limit(spark, skewed, as_if_large):
    salted_df, _, join_keys = joins.salt_hot_keys(
        skewed, spark.range(40).toDF("key"), ["key"]
    )
    max_group_size = salted_df.groupBy(join_keys).count().agg(F.max("count")).first()[0]
    assert max_group_size <= int(spark.conf.get(limits.MAX_GROUP_ROWS))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed, how):
    lookup = spark.range(40).selectExpr("id AS key", "repeat('x', 100) AS text")
    expected = skewed.join(lookup, "key", how)
    for max_bytes, is_broadcast in {10_000: True, 4000: False}.items():
        with settings(
            spark, {limits.MAX_BROADCAST_BYTES: max_bytes, limits.MAX_GROUP_ROWS: 100}
        ):
            joined = joins.join_lookup(skewed, lookup, ["key"], how)
        assert ("SortMergeJoin" not in get_physical_plan(joined)) == is_broadcast
        assert_same_rows(joined, expected)


@pytest.mark.parametrize(
    "extra", ["map(id, 1)", "struct(id, array(map('k', 1)))", "parse_json(string(id))"]
)
def test_salting_distributes_rows_differing_only_in_unhashable_column(
    spark, skewed, as_if_large, extra
):
    df = skewed.selectExpr("key", f"{extra} AS extra")
    df, _, join_keys = joins.salt_hot_keys(df, spark.range(40).toDF("key"), ["key"])
    assert df.groupBy(join_keys).count().agg(F.max("count")).first()[0] <= int(
        spark.conf.get(limits.MAX_GROUP_ROWS)
    )


def test_salted_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same types"):
        joins.salted_join(skewed, spark.range(40).selectExpr("int(id) AS key"), ["key"])


def test_partitioned_running_totals_match_single_window(skewed, as_if_large):
    df = skewed.dropna().withColumn("n", col("id") % 7)
    expected = ordering.with_windowed_running_totals(df, ["key"], [desc("id")], ["n"])
    assert_same_rows(
        ordering.with_running_totals(df, ["key"], [desc("id")], ["n"]).select(
            *expected.columns
        ),
        expected,
    )


def test_row_numbers_and_ranks_match_single_window(skewed, as_if_large):
    df = skewed.dropna()
    expected = df.selectExpr(
        "*", "bigint(row_number() OVER (ORDER BY key, id)) AS place"
    )
    assert_same_rows(
        ordering.with_global_row_number(df, ["key", "id"], "place"), expected
    )
    expected = df.selectExpr("*", "bigint(rank() OVER (ORDER BY key DESC)) AS place")
    assert_same_rows(ordering.with_descending_rank(df, "key", "place"), expected)


def test_exact_quantiles_match_numpy(skewed, as_if_large):
    df = skewed.dropna().withColumn("value", (F.hash("id") % 300).cast("double"))
    probabilities = {"lowest": 0.0, "third": 1 / 3, "median": 0.5, "highest": 1.0}
    expected = (
        to_sorted_pandas(df, "id")
        .groupby("key")
        .value.quantile(list(probabilities.values()))
        .unstack()
    )
    quantiles = to_sorted_pandas(
        ordering.exact_quantiles(df, ["key"], "value", probabilities), "key"
    )
    np.testing.assert_allclose(quantiles[list(probabilities)], expected, atol=1e-9)


@pytest.mark.parametrize("name", NO_SHUFFLE_JOBS + SINGLE_SHUFFLE_JOBS)
def test_simple_jobs_avoid_python_udfs_and_extra_shuffles(spark, tiny_dir, name):
    plan = get_physical_plan(JOBS[name](spark, tiny_dir))
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    assert plan.count(" Exchange ") == (name in SINGLE_SHUFFLE_JOBS)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        filter_plan = get_physical_plan(
            JOBS["filter_profiles"](spark, tiny_dir, meter_id="Apt11")
        )
        split_plan = get_physical_plan(JOBS["random_split"](spark, tiny_dir))
    assert (
        "GreaterThan(profile_day,2016-01-01)" in filter_plan
        and "EqualTo(meter_id,Apt11)" in filter_plan
    )
    assert "power" not in split_plan


def test_stored_profile_reads_use_partition_pruning(spark, tiny_dir, tmp_path):
    work_dir = str(tmp_path)
    stored_df = ingest.number_profiles(
        spark, table_path(tiny_dir, "day_profiles"), work_dir
    )
    cluster_counts = JOBS["stream_cluster_counts"](
        spark, work_dir, models_path=table_path(tiny_dir, "saved_models")
    )
    assert_same_rows(cluster_counts, run_sql(STREAM_CLUSTER_COUNTS, tiny_dir))
    may_profiles = stored_df.where(
        "profile_day BETWEEN '2016-05-03' AND '2016-05-31'"
    ).toArrow()
    target_profile = may_profiles.to_pylist()[0]
    request = (
        1,
        "Show",
        target_profile["meter_id"],
        *str(target_profile["profile_day"]).split("-"),
        None,
        None,
        None,
    )
    spark.createDataFrame([request], SCHEMAS["form_requests"]).write.parquet(
        f"{work_dir}/form_requests"
    )
    # Corrupt the other month partitions so that reading any of their files fails the test.
    other_month_files = [
        path
        for path in tmp_path.glob("day_profiles/*/*.parquet")
        if path.parent.name != "month=2016-05-01"
    ]
    assert len(other_month_files) >= 11
    for path in other_month_files:
        path.write_text("unreadable")

    assert_same_rows(
        JOBS["filter_profiles"](
            spark, work_dir, date(2016, 5, 2), date(2016, 6, 1), valid=None
        ),
        may_profiles,
    )
    lookup_result = JOBS["lookup_profiles"](spark, work_dir)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        assert f"EqualTo(meter_id,{target_profile['meter_id']})" in get_physical_plan(
            lookup_result
        )
    assert [row.status for row in lookup_result.collect()] == ["found"]


@pytest.mark.parametrize(
    ("meter_id", "is_split"), [('say "a, b"', True), ("two\nlines", False)]
)
def test_large_profile_csv_is_split_unless_it_has_multiline_fields(
    spark, tiny_dir, tmp_path, meter_id, is_split
):
    lines = load_table(spark, tiny_dir, "profile_csv_rows").withColumn(
        "meter_id", lit(meter_id)
    )
    profile_text.write_profile_lines(lines.coalesce(1), f"{tmp_path}/csv")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        records = profile_text.read_profile_csv(spark, f"{tmp_path}/csv")
        assert (records.select(spark_partition_id()).distinct().count() > 1) == is_split
        assert_same_rows(
            records.select("row_no", "meter_id"), lines.select("row_no", "meter_id")
        )


def test_multi_decade_gap_is_filled_by_multiple_tasks(spark):
    hourly = spark.range(2).selectExpr(
        "'only' AS meter_id",
        "timestamp_seconds(id * 400000 * 3600) AS hour_ts",
        "1L AS n_readings",
        "2D AS power",
    )
    filled = to_sorted_pandas(
        resampling.fill_missing_hours(hourly).withColumn("task", spark_partition_id()),
        "hour_ts",
    )
    assert len(filled) == filled.hour_ts.nunique() == 400_001
    assert filled.index[filled.n_readings == 1].tolist() == [0, 400_000]
    assert filled.task.value_counts().max() < len(filled) / 2


@pytest.mark.parametrize(
    "name", ["meter_tree_predictions", "routed_cluster_predictions"]
)
def test_training_shuffles_once_and_job_count_is_independent_of_meter_count(
    spark, tiny_dir, sample_dir, name
):
    sc, job_counts = spark.sparkContext, []
    for input_dir in (tiny_dir, sample_dir):
        sc.setJobGroup(name + input_dir, "training")
        predictions = JOBS[name](spark, input_dir)
        assert get_physical_plan(predictions).count(" Exchange ") == 1
        predictions.collect()
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(name + input_dir)))
    assert job_counts[0] == job_counts[1]


def test_scoring_with_stored_forests_shuffles_each_side_once(spark, tiny_dir):
    stored_forests = storage.store_table(
        forests.fit_forests(load_valid_days_by_meter(spark, tiny_dir)), "forests"
    )
    assert (
        get_physical_plan(
            forests.score_with_forests(
                load_day_features(spark, tiny_dir), stored_forests
            )
        ).count(" Exchange ")
        == 2
    )


def test_executor_code_unpickles_without_package_installed():
    modules = [
        import_module(module.name)
        for package in (learners, models, scaling)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    functions = [
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
    ]
    unpickle_script = "import pickle, sys; sys.modules['meterlens'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(functions),
        check=True,
    )


def test_scratch_path_uses_configured_shared_dir(spark):
    assert storage.new_scratch_path(spark, "anything").startswith(
        spark.conf.get(storage.SHARED_DIR_CONF_KEY)
    )


def test_shared_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.SHARED_DIR_CONF_KEY):
        storage.get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
