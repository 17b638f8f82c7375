"""Jobs that report on the archived results of clustered and unclustered experiments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, size

from meterlens.operators import results
from meterlens.operators.results import WEIGHTED_METRICS
from meterlens.schemas import CLUSTER_METRICS, TREE_METRICS
from meterlens.sources.tables import load_table
from meterlens.sources.upsert import UpsertTable, merge_on
from meterlens.storage import materialize, new_scratch_path, store_table


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each meter's per-cluster metrics, weighted by cluster size.

    The result is null if any cluster failed, because skipping that cluster would bias the average upwards.
    """
    metrics_df = results.unpivot_weighted_metrics(
        _load_clustered_results(spark, data_dir), CLUSTER_METRICS
    )
    return metrics_df.withColumnRenamed("value", "weighted_value")


def consolidate_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the final clustered metrics, weighted by cluster size, with a fallback to unclustered results.

    If a meter's weighted decision-tree accuracy is undefined, all nine metrics come from its
    unclustered run, and `used_fallback` is set.
    """
    consolidated_df = results.consolidate_metrics(
        _load_clustered_results(spark, data_dir),
        _load_unclustered_results(spark, data_dir),
    )
    return store_table(consolidated_df, "consolidated_results", output)


def best_of_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the better of the clustered and unclustered results per meter and metric, and record which one it is.

    The result is optimistically biased because the selection uses the test set.
    """
    return _load_comparison(spark, data_dir).drop("k")


def clustering_gain_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise whether clustering before classification improves detection, by metric and number of clusters."""
    return results.summarise_gain_by_k(_load_comparison(spark, data_dir))


def override_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Idempotently merge manual corrections into a stored copy of the unclustered results.

    If a value has multiple corrections, the highest `fix_id` takes precedence. The copy is created on
    the first run for a given `output`; later runs only merge corrections.
    """
    archived_df = results.with_fix_ids(
        _load_unclustered_results(spark, data_dir), TREE_METRICS
    )
    table = UpsertTable(
        spark,
        output or new_scratch_path(spark, "corrected_results"),
        archived_df.schema,
    )
    table.upsert(archived_df, merge_on(["meter_id"]), batch="archive")
    table.upsert(
        _load_metric_fixes(spark, data_dir),
        lambda target_df, fixes_df: results.apply_fixes(
            target_df, fixes_df, TREE_METRICS
        ),
    )
    n_overridden = size(
        array_compact(array(*(f"{metric}_fix_id" for metric in TREE_METRICS)))
    )
    return table.read().select(
        "meter_id", *TREE_METRICS, n_overridden.alias("n_overridden")
    )


def describe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each unclustered metric across all meters: count, mean, stddev, min, max and exact quartiles."""
    return _describe_values(
        results.unpivot_unclustered_metrics(_load_unclustered_results(spark, data_dir))
    )


def describe_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each weighted clustered metric across all meters, with the same statistics as `describe_metrics`."""
    return _describe_values(
        results.unpivot_weighted_metrics(
            _load_clustered_results(spark, data_dir), CLUSTER_METRICS
        ),
        CLUSTER_METRICS,
    )


def describe_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the number of clusters and the silhouette score across all meters."""
    return _describe_values(
        results.unpivot_clustering_metrics(_load_clustered_results(spark, data_dir)),
        results.CLUSTERING_METRICS,
    )


def missing_metric_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every missing result by meter and metric, with totals, so that failed runs can be retried."""
    return results.find_missing_values(
        {
            "tree_results": results.unpivot_unclustered_metrics(
                _load_unclustered_results(spark, data_dir)
            ),
            "cluster_results": results.unpivot_weighted_metrics(
                _load_clustered_results(spark, data_dir)
            ),
        }
    )


def best_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final report: correct the clustered results, then summarise each meter's best result fleet-wide."""
    weighted_df = results.with_fix_ids(
        results.weighted(_load_clustered_results(spark, data_dir)), WEIGHTED_METRICS
    )
    corrected_df = results.apply_fixes(
        weighted_df, _load_metric_fixes(spark, data_dir), WEIGHTED_METRICS
    )
    comparison_df = results.compare(
        _load_unclustered_results(spark, data_dir), corrected_df
    )
    return _describe_values(
        materialize(comparison_df.select("metric", col("best_value").alias("value")))
    )


def _describe_values(
    values_df: DataFrame, metrics: Sequence[str] = TREE_METRICS
) -> DataFrame:
    return (
        results.describe(values_df, {"metric": metrics})
        .drop("n_rows")
        .withColumnRenamed("n_values", "n_meters")
    )


def _load_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.compare(
        _load_unclustered_results(spark, data_dir),
        results.weighted(_load_clustered_results(spark, data_dir)),
    )


def _load_unclustered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "tree_results")


def _load_clustered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "cluster_results")


def _load_metric_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "metric_fixes")
