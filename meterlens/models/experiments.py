"""Hold-out experiments that simulate tampering, split, train and evaluate per meter or per cluster of its days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from meterlens.functions.draws import DEFAULT_SEED
from meterlens.functions.lists import collect_in_order
from meterlens.learners.kmeans import MAX_K
from meterlens.models.clustering import assign_day_clusters
from meterlens.models.detectors import Detector, fit_and_measure
from meterlens.operators.profiles import valid_days, with_features, without_features
from meterlens.operators.samples import build_balanced_samples, split_randomly
from meterlens.scaling.groups import Groups
from meterlens.scaling.joins import join_lookup
from meterlens.schemas import CLUSTERED, METRIC_NAMES_BY_SUFFIX, UNCLUSTERED
from meterlens.storage import materialize

# Train/test split keys. SPLIT_ROWS assigns a day and its tampered copy independently; SPLIT_DAYS keeps them together.
SPLIT_ROWS = ("sample_id", "true_label")
SPLIT_DAYS = ("meter_id", "profile_day")

_CLUSTERED_METER = ("meter_id", "k", "silhouette")


def valid_days_by_meter(profiles: DataFrame) -> Groups:
    """Group valid days by meter as input to the experiments.

    Group sizes are computed before filtering, so validation does not need a separate pass.
    """
    return Groups.of(profiles, ["meter_id"]).transform(valid_days)


def evaluate_meters(
    meters: Groups,
    detectors: Sequence[Detector],
    seed: int = DEFAULT_SEED,
    split_key: Sequence[str] = SPLIT_ROWS,
) -> DataFrame:
    """Run `fit_and_measure` on a random train/test split of each group's valid days and their tampered copies."""
    samples = meters.transform(
        lambda days: split_randomly(
            build_balanced_samples(days, seed), *split_key, seed=seed
        )
    )
    return fit_and_measure(samples, detectors, seed)


def evaluate_clusters(
    meters: Groups,
    detectors: Sequence[Detector],
    seed: int = DEFAULT_SEED,
    max_k: int = MAX_K,
    *,
    on_components: bool = False,
) -> DataFrame:
    """Cluster each meter's valid days and evaluate each cluster separately. Results include `k` and `silhouette`.

    A tampered copy inherits the cluster of its original day. This makes the metrics optimistic, because
    in production a tampered day would be assigned to a cluster based on its own values.
    """
    clusters = assign_day_clusters(
        meters.transform(with_features), seed, max_k, on_components=on_components
    )
    return evaluate_meters(clusters.transform(without_features), detectors, seed)


def evaluate_clusterings(
    profiles: DataFrame,
    clusterings: Sequence[str],
    detectors: Sequence[Detector],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return metrics per meter, model and `clustering`. Clustered metrics are weighted by cluster size.

    A meter whose clustered accuracy is undefined falls back to its unclustered results, flagged by
    `used_fallback`. All models share the same split, so the fallback applies to all of them or to none.
    """

    def build_result(metrics_col: str, clustering: str, used_fallback: bool) -> Column:
        tag_cols = lit(clustering).alias("clustering"), lit(used_fallback).alias(
            "used_fallback"
        )
        return struct(*tag_cols, col(f"{metrics_col}.*"))

    def pack_metrics(results: DataFrame, name: str) -> DataFrame:
        return results.select(
            "meter_id",
            "model",
            struct("n_days", *METRIC_NAMES_BY_SUFFIX.values()).alias(name),
        )

    def explode_results(results: DataFrame, *structs: Column) -> DataFrame:
        return results.select("meter_id", "model", inline(array(*structs)))

    meters = valid_days_by_meter(profiles)
    unclustered = build_result("plain", UNCLUSTERED, False)
    if CLUSTERED not in clusterings:
        return explode_results(
            pack_metrics(evaluate_meters(meters, detectors, seed), "plain"), unclustered
        )

    weighted_df = pack_metrics(
        weight_by_cluster_size(evaluate_clusters(meters, detectors, seed)), "weighted"
    )
    needs_fallback = col("weighted.accuracy").isNull()
    if UNCLUSTERED not in clusterings:
        weighted_df = materialize(weighted_df)
        fallback_meter_ids = (
            weighted_df.filter(needs_fallback).select("meter_id").distinct()
        )
        meters = valid_days_by_meter(
            join_lookup(profiles, fallback_meter_ids, ["meter_id"])
        )
    joined_df = weighted_df.join(
        pack_metrics(evaluate_meters(meters, detectors, seed), "plain"),
        ["meter_id", "model"],
        "left",
    )
    clustered = when(needs_fallback, build_result("plain", CLUSTERED, True)).otherwise(
        build_result("weighted", CLUSTERED, False)
    )
    return explode_results(joined_df, unclustered, clustered).filter(
        col("clustering").isin(*clusterings)
    )


def weight_by_cluster_size(results: DataFrame) -> DataFrame:
    """Average metrics per meter and model, weighted by cluster size. A metric is null if any cluster's is null."""

    def weighted_mean(metric: str) -> Column:
        return when(
            count(metric) == count("*"),
            F.sum(col("n_days") * col(metric)) / F.sum("n_days"),
        )

    return results.groupBy(*_CLUSTERED_METER, "model").agg(
        F.sum("n_days").alias("n_days"),
        *(
            weighted_mean(metric).alias(metric)
            for metric in METRIC_NAMES_BY_SUFFIX.values()
        ),
    )


def pivot_metrics(results: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot per-model results to one row per group, with columns such as `dtc_acc` and `gbt_auprc`."""
    keys = [
        name
        for name in results.columns
        if name != "model" and name not in METRIC_NAMES_BY_SUFFIX.values()
    ]
    metric_cols = (
        F.max(when(col("model") == model, col(metric))).alias(f"{model}_{suffix}")
        for model in models
        for suffix, metric in METRIC_NAMES_BY_SUFFIX.items()
    )
    return results.groupBy(*keys).agg(*metric_cols)


def collect_cluster_metrics(results: DataFrame, models: Sequence[str]) -> DataFrame:
    """Aggregate per-cluster results to one row per meter, with `n_per_k` and the metrics as parallel arrays."""
    is_first_model = col("model") == models[0]
    metric_cols = (
        collect_in_order("cluster_no", metric, where=col("model") == model).alias(
            f"{model}_{suffix}"
        )
        for model in models
        for suffix, metric in METRIC_NAMES_BY_SUFFIX.items()
    )
    aggregated_df = results.groupBy(*_CLUSTERED_METER).agg(
        F.sum(when(is_first_model, col("n_days"))).alias("n_days"),
        collect_in_order("cluster_no", "n_days", where=is_first_model).alias("n_per_k"),
        *metric_cols,
    )
    return aggregated_df.select(
        "meter_id", "n_days", *aggregated_df.drop("meter_id", "n_days").columns
    )
