"""Detector evaluation metrics over `true_label`, `score` and `prediction`. Tampered (1) is the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from meterlens.functions.lists import collect_in_order
from meterlens.functions.numbers import finite_or_null, is_finite
from meterlens.operators.tampering import Attack
from meterlens.scaling.joins import join_lookup
from meterlens.scaling.limits import split_by_group_size
from meterlens.scaling.ordering import with_running_totals, with_windowed_running_totals
from meterlens.storage import materialize

ALARM_THRESHOLD = 0.5

_CLASSES = ("tampered", "normal")
_SEARCH_STEPS = 12
_N_CUT_POINTS = 2**_SEARCH_STEPS - 1


def is_suspect() -> Column:
    return col("score") > ALARM_THRESHOLD


def confusion_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and accuracy per group, ignoring rows with a null label or prediction."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
    counts = (
        count_if(
            (col("true_label") == label) & (col("prediction") == prediction)
        ).alias(name)
        for name, (label, prediction) in outcomes.items()
    )
    return (
        scored.groupBy(*keys)
        .agg(*counts)
        .withColumn("accuracy", expr("try_divide(tp + tn, tp + fp + tn + fn)"))
    )


def compute_group_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class counts, `accuracy` at the alarm threshold, and exact `auroc` and `auprc` per group.

    `auroc` and `auprc` are null unless the group has finite scores for both classes.
    """
    regular, oversized, _ = split_by_group_size(scored, keys)
    # Repartition once so that the per-score counts, the window and the final aggregation share a shuffle.
    counts = _count_by_score(regular.repartition(*keys), keys)
    metrics = _aggregate_curve_metrics(
        with_windowed_running_totals(counts, keys, [desc("score")], _CLASSES), keys
    )
    return (
        metrics
        if oversized is None
        else metrics.unionByName(
            _aggregate_curve_metrics(_cumulative_counts_by_score(oversized, keys), keys)
        )
    )


def compute_pooled_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `compute_group_metrics`, for a few groups known to be large, such as one model across the fleet."""
    return _aggregate_curve_metrics(
        _cumulative_counts_by_score(_filter_rankable(scored), keys), keys
    )


def with_classes_swapped(scored: DataFrame) -> DataFrame:
    """Make normal days the positive class and negate the scores, so the least suspicious rows rank first."""
    is_normal = when(col("true_label").isin(0, 1), col("true_label") == 0)
    return scored.withColumns(
        {"true_label": is_normal.cast("int"), "score": -col("score")}
    )


def compute_curve_points(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall points, using each distinct score as an inclusive threshold."""
    return _cumulative_counts_by_score(_filter_rankable(scored), keys).selectExpr(
        *keys,
        "score AS threshold",
        "tampered_so_far AS tp",
        "normal_so_far AS fp",
        "try_divide(tampered_so_far, tampered_total) AS tp_rate",
        "try_divide(normal_so_far, normal_total) AS fp_rate",
        "tampered_so_far / (tampered_so_far + normal_so_far) AS precision_value",
    )


def find_thresholds_for_budgets(
    points: DataFrame, keys: Sequence[str], max_fp_rates: Sequence[float]
) -> DataFrame:
    """Return the lowest `compute_curve_points` threshold within each false positive rate budget, or null if none is."""

    def value_within_budget(name: str) -> Column:
        return when(col("fp_rate") <= col("max_fp_rate"), col(name))

    points_by_budget = points.withColumn(
        "max_fp_rate", explode(lit(list(max_fp_rates)))
    )
    return points_by_budget.groupBy(*keys, "max_fp_rate").agg(
        F.min(value_within_budget("threshold")).alias("threshold"),
        F.max(value_within_budget("tp_rate")).alias("tp_rate"),
        F.max(value_within_budget("fp_rate")).alias("fp_rate"),
    )


def estimate_curve_areas(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate AUROC and AUPRC for a few very large groups, without sorting or shuffling their rows.

    Scores are bucketed by binary search over 4,095 quantiles of the tampered rows' scores. A score equal
    to a quantile gets its own bucket, so large ties stay exact. Every other bucket spans less than 1/2000
    of recall, which bounds the error of both metrics at 0.005 regardless of class imbalance.
    """
    rankable = _filter_rankable(scored)
    probabilities_sql = (
        "array("
        + ", ".join(
            f"{index / (_N_CUT_POINTS - 1)!r}D" for index in range(_N_CUT_POINTS)
        )
        + ")"
    )
    quantiles = expr(f"percentile_approx(score, {probabilities_sql}, 10000)").alias(
        "cuts"
    )
    cut_points = materialize(
        rankable.filter(col("true_label") == 1).groupBy(*keys).agg(quantiles)
    )
    indexed = join_lookup(rankable, cut_points, keys, "left").withColumn(
        "below", lit(0)
    )
    for exponent in reversed(range(_SEARCH_STEPS)):
        step = 2**exponent
        indexed = indexed.withColumn(
            "below",
            expr(f"IF(cuts[below + {step - 1}] < score, below + {step}, below)"),
        )
    bucketed = indexed.withColumn(
        "score", expr("2D * below + IF(get(cuts, below) = score, 1, 0)")
    )
    points = with_windowed_running_totals(
        _count_by_score(bucketed, keys), keys, [desc("score")], _CLASSES
    )
    return _aggregate_curve_metrics(points, keys).drop("accuracy")


def detection_rates(scored: DataFrame) -> DataFrame:
    """Compute the fraction of flagged rows per model and attack, both overall and macro-averaged across meters."""
    is_evaluable = col("attack").isin([attack.value for attack in Attack]) & col(
        "prediction"
    ).isin(0, 1)
    meter_counts = (
        scored.filter(is_evaluable)
        .groupBy("model", "attack", "meter_id")
        .agg(count("*").alias("n_rows"), F.sum("prediction").alias("n_flagged"))
    )
    return meter_counts.groupBy("model", "attack").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_flagged").alias("n_flagged"),
        (F.sum("n_flagged") / F.sum("n_rows")).alias("flagged_share"),
        count("*").alias("n_meters"),
        avg(col("n_flagged") / col("n_rows")).alias("mean_meter_share"),
    )


def accuracy_by_cluster(scored: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return one row per meter, with per-cluster test day counts and model accuracies as parallel arrays."""
    is_evaluable = col("true_label").isin(0, 1) & col("prediction").isin(0, 1)
    is_correct = (col("prediction") == col("true_label")).cast("double")
    aggregations = {"n_test_days": count_distinct("profile_day")}
    aggregations |= {
        f"{model}_acc": avg(when(col("model") == model, is_correct)) for model in models
    }
    cluster_metrics = (
        scored.filter(
            is_evaluable & col("cluster_no").isNotNull() & col("model").isin(*models)
        )
        .groupBy("meter_id", "cluster_no")
        .agg(*(column.alias(name) for name, column in aggregations.items()))
    )
    return cluster_metrics.groupBy("meter_id").agg(
        collect_in_order("cluster_no", "cluster_no").alias("clusters"),
        *(collect_in_order("cluster_no", name).alias(name) for name in aggregations),
    )


def _filter_rankable(scored: DataFrame) -> DataFrame:
    return scored.filter(col("true_label").isin(0, 1) & is_finite(col("score")))


def _count_by_score(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each class per distinct score. Unrankable rows are not counted, but keep their group in the result."""

    def count_label(label: int) -> Column:
        return count_if((col("true_label") == label) & col("score").isNotNull())

    cleaned = scored.withColumn("score", finite_or_null(col("score")))
    return cleaned.groupBy(*keys, "score").agg(
        count_label(1).alias("tampered"), count_label(0).alias("normal")
    )


def _cumulative_counts_by_score(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_running_totals(
        _count_by_score(scored, keys), keys, [desc("score")], _CLASSES
    )


def _aggregate_curve_metrics(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Integrate both curves with the trapezoidal rule, deriving each previous point from the current row's counts."""
    tampered = col("tampered")
    normal = col("normal")
    tp = col("tampered_so_far")
    n_flagged = col("tampered_so_far") + col("normal_so_far")
    precision = try_divide(tp, n_flagged)
    # At zero recall, the precision-recall curve takes the precision of its first point.
    prev_precision = coalesce(
        try_divide(tp - tampered, n_flagged - tampered - normal), precision
    )
    n_tampered = F.sum(tampered)
    n_normal = F.sum(normal)
    has_both_classes = (n_tampered > 0) & (n_normal > 0)
    return points.groupBy(*keys).agg(
        n_tampered.alias("n_tampered"),
        n_normal.alias("n_normal"),
        try_divide(
            F.sum(when(is_suspect(), tampered).otherwise(normal)), n_tampered + n_normal
        ).alias("accuracy"),
        when(
            has_both_classes,
            F.sum(normal * (tp - tampered / 2)) / n_tampered / n_normal,
        ).alias("auroc"),
        when(
            has_both_classes,
            F.sum(tampered * (precision + prev_precision) / 2) / n_tampered,
        ).alias("auprc"),
    )
