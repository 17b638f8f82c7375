"""Experiments that evaluate per-meter tampering detectors.

Unless a job reads labelled days, one tampered copy is generated for every valid day. Each row is then assigned
to the training set with probability 0.7. The metrics are test accuracy, AUROC and AUPRC. All are null if the
training or test set is empty; AUROC and AUPRC are also null if the test set contains only one class.
"""

import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from meterlens.functions.draws import DEFAULT_SEED, random_key
from meterlens.functions.numbers import weighted_mean
from meterlens.functions.profile import N_FEATURES
from meterlens.learners.kmeans import MAX_K
from meterlens.models import experiments, pooled_classifiers
from meterlens.models.detectors import (
    CLUSTER_NETWORK,
    FEATURE_SETS,
    METER_NETWORK,
    TREE_DETECTORS,
    Detector,
    fit_and_measure,
)
from meterlens.operators import profiles, readings, resampling, results
from meterlens.operators.quality import compute_group_metrics
from meterlens.operators.samples import split_randomly
from meterlens.plans.inputs import (
    load_labelled_samples,
    load_labelled_samples_by_meter,
    load_profiles,
    load_valid_days_by_meter,
)
from meterlens.scaling.groups import Groups
from meterlens.schemas import (
    CLASSIFIERS,
    CLUSTERED,
    METRIC_NAMES_BY_SUFFIX,
    TREE_METRICS,
    TREE_MODELS,
    UNCLUSTERED,
)
from meterlens.sources.tables import find_table, read_table
from meterlens.sources.upsert import UpsertTable, merge_on
from meterlens.storage import (
    exists,
    fingerprint_files,
    materialize,
    list_name_suffixes,
    new_scratch_path,
    resolve_output_path,
    store_table,
    write_once,
)

_MEASURES = tuple(METRIC_NAMES_BY_SUFFIX.values())
_STORED_NETWORKS = "meter_id string, n_rows bigint, n_train bigint, n_test bigint, accuracy double, layers string"


def evaluate_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate three tree models per meter, each trained on that meter's normal and tampered days.

    Writes `tree_results`: one row per meter, with one column per model and metric.
    """
    metrics = experiments.evaluate_meters(
        load_valid_days_by_meter(spark, data_dir), TREE_DETECTORS, seed
    )
    return store_table(
        experiments.pivot_metrics(metrics, TREE_MODELS).drop("feature_set"),
        "tree_results",
        output,
    )


def evaluate_trees_by_day(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate the tree models with a split grouped by day, so a day and its tampered copy never leak across sets."""
    meter_groups = load_valid_days_by_meter(spark, data_dir)
    metrics = experiments.evaluate_meters(
        meter_groups, TREE_DETECTORS, seed, experiments.SPLIT_DAYS
    )
    meter_metrics = experiments.pivot_metrics(metrics, TREE_MODELS).drop("feature_set")
    return store_table(meter_metrics, "tree_results_by_day", output)


def evaluate_mlp(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    hidden: Sequence[int] = METER_NETWORK.hidden,
) -> DataFrame:
    """Evaluate one neural network per meter, trained on that meter's pre-labelled days.

    The default layer sizes are 28, 60, 10 and 2. Writes `network_results`, with one row per meter.
    """
    metrics = _evaluate_networks(
        load_labelled_samples_by_meter(spark, data_dir), hidden, seed
    )
    return store_table(metrics, "network_results", output)


def describe_network_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Summarise the accuracy of the per-meter networks across all meters: count, mean, spread and exact quartiles.

    Reads the `network_results` table that `evaluate_mlp` wrote to `data_dir`, or runs that job if it is missing.
    """
    path = find_table(spark, data_dir, "network_results")
    metrics = (
        spark.read.parquet(path)
        if exists(spark, path)
        else evaluate_mlp(spark, data_dir, output, seed)
    )
    summary = results.describe(
        metrics.selectExpr("'mlp_acc' AS metric", "accuracy AS value"),
        {"metric": ["mlp_acc"]},
    )
    return summary.withColumnRenamed("n_rows", "n_meters")


def network_results_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    layers: Sequence[str] = ("28-50-10-2", "28-60-10-2"),
) -> DataFrame:
    """Compare the test accuracy distributions of several per-meter network architectures on the same split.

    An architecture has 28 inputs, any hidden layer sizes and 2 outputs. Its per-meter results overwrite only its own
    partition of `network_results_by_layers`. Returns one row per architecture, computed from the written results.
    """
    hidden_sizes_by_shape = {shape: _parse_hidden_sizes(shape) for shape in layers}
    if not hidden_sizes_by_shape:
        raise ValueError("Name the layers of at least one network.")
    meter_groups = load_labelled_samples_by_meter(spark, data_dir)
    path = resolve_output_path(spark, output, "network_results_by_layers")
    for shape, hidden in hidden_sizes_by_shape.items():
        store_table(
            _evaluate_networks(meter_groups, hidden, seed), f"layers={shape}", path
        )
    return summarise_stored_networks(spark, path, list(hidden_sizes_by_shape))


def summarise_stored_networks(
    spark: SparkSession, path: str, layers: Sequence[str] = ()
) -> DataFrame:
    """Summarise the table written by `network_results_report` without retraining. Defaults to all architectures."""
    shapes = list(dict.fromkeys(layers)) or list_name_suffixes(spark, path, "layers=")
    if not shapes:
        raise ValueError(f"{path} holds no network results by layers.")
    metrics = (
        spark.read.schema(_STORED_NETWORKS)
        .parquet(path)
        .filter(col("layers").isin(shapes))
    )
    summary = results.describe(
        metrics.selectExpr("layers", "accuracy AS value"), {"layers": shapes}
    )
    row_counts = metrics.groupBy("layers").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_test").alias("n_test")
    )
    report = row_counts.join(
        summary.withColumnRenamed("n_rows", "n_meters"), "layers", "right"
    )
    return report.fillna(0, ["n_rows", "n_test"])


def evaluate_fleet_mlp(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    hidden: Sequence[int] = METER_NETWORK.hidden,
) -> DataFrame:
    """Train one network on all meters and evaluate it per meter, using the same split as `evaluate_mlp`.

    Comparing the two jobs shows which meters benefit from a dedicated network.
    """
    samples = split_randomly(
        load_labelled_samples(spark, data_dir), "sample_id", seed=seed
    )
    model = pooled_classifiers.fit_classifier(
        samples.filter("is_train"), "mlp", hidden, seed
    )
    scored = pooled_classifiers.score(model, samples.filter("NOT is_train"))
    return compute_group_metrics(
        scored.select("meter_id", "true_label", "score"), ["meter_id"]
    )


def evaluate_clustered_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_k: int = MAX_K,
) -> DataFrame:
    """Run the main experiment: cluster each meter's days, then evaluate three tree models within each cluster.

    Writes `cluster_results`: one row per meter, with sizes and metrics as arrays in cluster order.
    """
    metrics = experiments.evaluate_clusters(
        load_valid_days_by_meter(spark, data_dir), TREE_DETECTORS, seed, max_k
    )
    return store_table(
        experiments.collect_cluster_metrics(metrics, TREE_MODELS),
        "cluster_results",
        output,
    )


def evaluate_clustered_mlp(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_k: int = MAX_K,
    hidden: Sequence[int] = CLUSTER_NETWORK.hidden,
) -> DataFrame:
    """Cluster each meter's days, then evaluate a neural network within each cluster.

    The default layer sizes are 28, 50, 10 and 2. Writes `cluster_network_results`: one row per meter, with
    the per-cluster accuracies and their mean weighted by cluster size.
    """
    meter_groups = load_valid_days_by_meter(spark, data_dir)
    detectors = [Detector("mlp", hidden=tuple(hidden))]
    metrics = experiments.evaluate_clusters(meter_groups, detectors, seed, max_k)
    meter_metrics = experiments.collect_cluster_metrics(metrics, ["mlp"]).drop(
        "mlp_auroc", "mlp_auprc"
    )
    summary = meter_metrics.withColumn(
        "mlp_acc_agg", weighted_mean("mlp_acc", "n_per_k")
    )
    return store_table(summary, "cluster_network_results", output)


def evaluate_clustered_trees_pca(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_k: int = MAX_K,
) -> DataFrame:
    """Run the clustered tree experiment on ten principal components instead of the 28 features.

    PCA is fitted per meter for clustering, then refitted on each cluster's samples. Writes
    `cluster_component_results` and returns the mean metrics per meter and model, weighted by cluster size.
    """
    meter_groups = load_valid_days_by_meter(spark, data_dir)
    detectors = [Detector(model, "pca") for model in TREE_MODELS]
    metrics = experiments.evaluate_clusters(
        meter_groups, detectors, seed, max_k, on_components=True
    )
    weighted_metrics = experiments.weight_by_cluster_size(
        store_table(metrics, "cluster_component_results", output)
    )
    return weighted_metrics.select(
        "meter_id", "model", "n_days", "k", "silhouette", *_MEASURES
    )


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare tree models across feature sets: hourly values with statistics, hourly values only, and PCA.

    All feature sets use the same samples. Writes the per-meter results to `feature_set_results` and returns
    their fleet-wide distribution for each feature set and metric.
    """
    detectors = [
        Detector(model, feature_set)
        for feature_set in FEATURE_SETS
        for model in TREE_MODELS
    ]
    metrics = experiments.evaluate_meters(
        load_valid_days_by_meter(spark, data_dir), detectors, seed
    )
    wide_metrics = store_table(
        experiments.pivot_metrics(metrics, TREE_MODELS), "feature_set_results", output
    )
    long_metrics = results.unpivot_unclustered_metrics(wide_metrics, ["feature_set"])
    summary = results.describe(
        long_metrics, {"feature_set": FEATURE_SETS, "metric": TREE_METRICS}
    )
    return summary.withColumnRenamed("n_rows", "n_meters")


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    meter_id: str | None = None,
    clustering: str | None = None,
    classification: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run detection for a meter, clustering method and classifier, and upsert the metrics into the results table.

    `clustering` is `None` or `K-Means`; `classification` is `Decision Tree`, `Random Forest` or
    `Gradient Boosting`. Omitting an option selects all of its values. The merge key is the meter, clustering
    method and classifier; rows with other keys are unchanged. Returns the full table.
    """
    clusterings = _resolve_choices(clustering, (UNCLUSTERED, CLUSTERED))
    classifiers = {
        CLASSIFIERS[name]: name
        for name in _resolve_choices(classification, CLASSIFIERS)
    }
    days = profiles.select_profiles(load_profiles(spark, data_dir), meter_id=meter_id)
    metrics = experiments.evaluate_clusterings(
        days, clusterings, [Detector(model) for model in classifiers], seed
    )
    named_metrics = metrics.replace(classifiers, subset=["model"]).withColumnRenamed(
        "model", "classification"
    )
    merge_key = ("meter_id", "clustering", "classification")
    updates = materialize(
        named_metrics.select(*merge_key, "n_days", *_MEASURES, "used_fallback")
    )
    table = UpsertTable(
        spark, output or new_scratch_path(spark, "experiments"), updates.schema
    )
    table.upsert(updates, merge_on(merge_key))
    return table.read()


def readings_to_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the end-to-end pipeline from coded readings to per-meter detection metrics, in resumable stages.

    Returns one row per meter and tree model. Meters with no valid days are included with null metrics.
    """
    readings_path = find_table(spark, data_dir, "coded_readings")
    return run_in_stages(
        spark, readings_path, output or new_scratch_path(spark, "stages"), seed
    )


def run_in_stages(
    spark: SparkSession, readings_path: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Process a table of coded readings through the checkpointed stages `profiles`, `validated` and `results`.

    A run resumes after the last completed stage under `output`. A stage is reused only if it was
    fully written and was built from the same input and seed.
    """
    version = f"-{fingerprint_files(spark, readings_path)}-{seed}"

    def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = write_once(
            spark,
            f"{output}/{name}",
            lambda path: build().write.parquet(path, "overwrite"),
            version,
        )
        return spark.read.parquet(path)

    def build_profiles() -> DataFrame:
        lines = read_table(spark, readings_path, "coded_readings")
        return resampling.daily_profiles(readings.decode_coded_lines(lines))

    def validate_profiles() -> DataFrame:
        return profiles.with_validity(
            profiles.with_null_safe_statistics(run_stage("profiles", build_profiles))
        )

    def compute_metrics() -> DataFrame:
        days = run_stage("validated", validate_profiles)
        row_no = random_key(seed, "day", *resampling.DAY_KEY).alias("row_no")
        meter_groups = experiments.valid_days_by_meter(
            days.filter("is_valid").select(row_no, *resampling.DAY_KEY, "power")
        )
        expected_keys = readings.distinct_meters(days).withColumn(
            "model", explode(lit(list(TREE_MODELS)))
        )
        metrics = expected_keys.join(
            experiments.evaluate_meters(meter_groups, TREE_DETECTORS, seed),
            ["meter_id", "model"],
            "left",
        )
        return metrics.select("meter_id", "model", "n_days", *_MEASURES).fillna(
            0, ["n_days"]
        )

    return run_stage("results", compute_metrics)


def _evaluate_networks(
    meter_groups: Groups, hidden: Sequence[int], seed: int
) -> DataFrame:
    samples = meter_groups.transform(
        lambda df: split_randomly(df, "sample_id", seed=seed)
    )
    metrics = fit_and_measure(samples, [Detector("mlp", hidden=tuple(hidden))], seed)
    return metrics.selectExpr(
        "meter_id", "n_train + n_test AS n_rows", "n_train", "n_test", "accuracy"
    )


def _parse_hidden_sizes(shape: str) -> list[int]:
    if not re.fullmatch(rf"{N_FEATURES}(-[1-9][0-9]*)*-2", shape):
        raise ValueError(
            f"Layers are written like {N_FEATURES}-60-10-2, from inputs to outputs, not {shape!r}."
        )
    return [int(size) for size in shape.split("-")[1:-1]]


def _resolve_choices(choice: str | None, valid_choices: Collection[str]) -> list[str]:
    if choice is not None and choice not in valid_choices:
        raise ValueError(
            f"Unknown choice {choice!r}. Use one of: {', '.join(valid_choices)}."
        )
    return list(valid_choices) if choice is None else [choice]
