"""Combine, correct and summarise stored experiment results.

*Unclustered* results have one value per meter and metric. *Clustered* results have one array per
meter and metric, alongside the cluster sizes `n_per_k`. Both have one row per meter.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    stddev_samp,
    when,
)

from meterlens.functions.numbers import finite_or_null, is_finite, weighted_mean
from meterlens.operators.profiles import stack
from meterlens.scaling.ordering import exact_quantiles
from meterlens.schemas import TREE_METRICS

WEIGHTED_METRICS = tuple(f"{metric}_agg" for metric in TREE_METRICS)
CLUSTERING_METRICS = ("k", "silhouette")
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Results within this tolerance are treated as equal.
TIE_TOLERANCE = 1e-9


def weighted(clustered: DataFrame) -> DataFrame:
    """Compute each tree metric's mean across clusters, weighted by cluster size, as `<metric>_agg`."""
    means = (
        weighted_mean(metric, "n_per_k").alias(f"{metric}_agg")
        for metric in TREE_METRICS
    )
    return clustered.select("meter_id", "k", *means)


def unpivot_weighted_metrics(
    clustered: DataFrame, metrics: Sequence[str] = TREE_METRICS
) -> DataFrame:
    """Return the means weighted by cluster size in long format: `meter_id`, `metric` and `value`."""
    unpivoted = clustered.unpivot(
        ["meter_id", "n_per_k"], list(metrics), "metric", "per_cluster"
    )
    return unpivoted.select(
        "meter_id", "metric", weighted_mean("per_cluster", "n_per_k").alias("value")
    )


def unpivot_unclustered_metrics(
    unclustered: DataFrame, keys: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Unpivot unclustered results to the key columns, `metric` and `value`. Non-finite values become null."""
    unpivoted = unclustered.unpivot(list(keys), list(TREE_METRICS), "metric", "value")
    return unpivoted.withColumn("value", finite_or_null(col("value")))


def unpivot_clustering_metrics(clustered: DataFrame) -> DataFrame:
    """Unpivot each meter's cluster count and silhouette score to `meter_id`, `metric` and `value`."""
    unpivoted = clustered.unpivot(
        "meter_id", list(CLUSTERING_METRICS), "metric", "value"
    )
    return unpivoted.withColumn("value", finite_or_null(col("value")))


def consolidate_metrics(clustered: DataFrame, unclustered: DataFrame) -> DataFrame:
    """Return weighted metrics, falling back to all unclustered ones for meters with a null weighted tree accuracy."""
    needs_fallback = col("dtc_acc_agg").isNull()
    metric_columns = (
        when(needs_fallback, finite_or_null(col(metric)))
        .otherwise(col(weighted_name))
        .alias(weighted_name)
        for metric, weighted_name in zip(TREE_METRICS, WEIGHTED_METRICS)
    )
    joined = weighted(clustered).join(unclustered, "meter_id", "left")
    return joined.select(
        "meter_id", "k", *metric_columns, needs_fallback.alias("used_fallback")
    )


def compare(unclustered: DataFrame, weighted_results: DataFrame) -> DataFrame:
    """Compare each unclustered metric with its weighted counterpart, adding `best_value` and `winner`.

    `best_value` is optimistically biased, because it is selected using the test set.
    """
    stack_args = ", ".join(
        f"'{metric}', {metric}, {weighted_name}"
        for metric, weighted_name in zip(TREE_METRICS, WEIGHTED_METRICS)
    )
    stack_expr = f"stack({len(TREE_METRICS)}, {stack_args}) AS (metric, unclustered_value, clustered_value)"
    unclustered_value = col("unclustered_value")
    clustered_value = col("clustered_value")
    winner = (
        when(clustered_value - unclustered_value > TIE_TOLERANCE, "clustered")
        .when(unclustered_value.isNotNull(), "unclustered")
        .when(clustered_value.isNotNull(), "clustered")
    )
    return (
        unclustered.join(weighted_results, "meter_id", "left")
        .selectExpr("meter_id", "k", stack_expr)
        .withColumn("unclustered_value", finite_or_null(unclustered_value))
        .withColumns(
            {
                "best_value": greatest(unclustered_value, clustered_value),
                "winner": winner,
            }
        )
    )


def summarise_gain_by_k(comparison: DataFrame) -> DataFrame:
    """Summarise the gain from clustering per cluster count and metric, for meters that have both results."""
    gain = col("clustered_value") - col("unclustered_value")
    return (
        comparison.filter(gain.isNotNull())
        .groupBy("k", "metric")
        .agg(
            count("*").alias("n_meters"),
            avg("unclustered_value").alias("mean_unclustered"),
            avg("clustered_value").alias("mean_clustered"),
            count_if(gain > TIE_TOLERANCE).alias("n_better"),
            count_if(gain < -TIE_TOLERANCE).alias("n_worse"),
        )
    )


def with_fix_ids(results: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add a null `<metric>_fix_id` column for each metric, as required by `apply_fixes`."""
    return results.selectExpr(
        "*", *(f"bigint(NULL) AS {metric}_fix_id" for metric in metrics)
    )


def apply_fixes(
    results: DataFrame, fixes: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Update individual metric values with their latest fix, recording its ID in `<metric>_fix_id`.

    Storing the ID makes the update idempotent and order-independent. Fixes without a finite value,
    or for an unknown meter or metric, are ignored.
    """
    agg_exprs, updated_columns = [], {}
    for metric in metrics:
        agg_exprs.append(
            f"max(fix_id) FILTER (WHERE metric = '{metric}') AS {metric}_new_id"
        )
        agg_exprs.append(
            f"max_by(new_value, fix_id) FILTER (WHERE metric = '{metric}') AS {metric}_new"
        )
        latest_id = f"greatest({metric}_fix_id, {metric}_new_id)"
        updated_columns[metric] = expr(
            f"IF({metric}_new_id = {latest_id}, {metric}_new, {metric})"
        )
        updated_columns[f"{metric}_fix_id"] = expr(latest_id)
    latest_fixes = (
        fixes.filter(is_finite(col("new_value")))
        .groupBy("meter_id")
        .agg(*map(expr, agg_exprs))
    )
    return (
        results.join(latest_fixes, "meter_id", "left")
        .withColumns(updated_columns)
        .select(*results.columns)
    )


def find_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows with a null `value` in each named table, with the null count per table and metric."""
    missing = stack(tables).filter(col("value").isNull())
    totals = missing.groupBy("source_table", "metric").agg(
        count("*").alias("n_missing")
    )
    # Safe to broadcast: there is one row per table and metric, regardless of the number of meters.
    missing_with_totals = missing.join(broadcast(totals), ["source_table", "metric"])
    return missing_with_totals.select("source_table", "meter_id", "metric", "n_missing")


def describe(values: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of `value`.

    `groups` maps each key column to its expected values. Every combination gets a row, even without data.
    """
    keys = list(groups)
    expected_groups = values.sparkSession.range(1, numPartitions=1).select()
    for key, key_values in groups.items():
        expected_groups = expected_groups.withColumn(
            key, explode(lit(list(key_values)))
        )
    stats = values.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return (
        expected_groups.join(stats, keys, "left")
        .join(exact_quantiles(values, keys, "value", QUARTILES), keys, "left")
        .fillna(0, ["n_rows", "n_values"])
        .select(
            *keys,
            "n_rows",
            "n_values",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )
