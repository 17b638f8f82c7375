"""Jobs that compute detection metrics from the scored test rows of earlier experiments."""

from pyspark.sql import DataFrame, SparkSession

from meterlens.operators import quality
from meterlens.schemas import TREE_MODELS
from meterlens.sources.tables import load_table

FALSE_ALARM_BUDGETS = (0.001, 0.01, 0.05, 0.1)

_METER_AND_MODEL = ("meter_id", "model")


def accuracy_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and confusion matrix counts per meter and model."""
    return quality.confusion_counts(
        _load_scored_days(spark, data_dir), _METER_AND_MODEL
    )


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve (AUROC) per meter and model.

    AUROC is the probability that a tampered day scores higher than a normal day, with ties counted as
    0.5. It is null unless both classes are present.
    """
    return quality.compute_group_metrics(
        _load_scored_days(spark, data_dir), _METER_AND_MODEL
    ).drop("accuracy", "auprc")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve (AUPRC) per meter and model.

    The curve has one point per distinct score, and starts at recall 0 with the first point's precision.
    """
    return quality.compute_group_metrics(
        _load_scored_days(spark, data_dir), _METER_AND_MODEL
    ).drop("accuracy", "auroc")


def area_under_pr_of_honest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUPRC with normal days as the positive class, to show how reliably a low score rules out tampering."""
    metrics_df = quality.compute_group_metrics(
        quality.with_classes_swapped(_load_scored_days(spark, data_dir)),
        _METER_AND_MODEL,
    )
    return metrics_df.select(*_METER_AND_MODEL, "auprc")


def fleet_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves across all meters, for alarm threshold selection."""
    return quality.compute_curve_points(_load_scored_days(spark, data_dir), ["model"])


def alarm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's lowest threshold within each false-alarm budget, and the resulting true positive rate.

    A budget is the maximum acceptable false positive rate: the fraction of normal days that raise an alarm.
    """
    return quality.find_thresholds_for_budgets(
        fleet_curve_points(spark, data_dir), ["model"], FALSE_ALARM_BUDGETS
    )


def fleet_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUROC and AUPRC across all meters."""
    return quality.compute_pooled_metrics(
        _load_scored_days(spark, data_dir), ["model"]
    ).drop("accuracy")


def approx_fleet_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUROC and AUPRC across all meters to within 0.005, without sorting."""
    return quality.estimate_curve_areas(_load_scored_days(spark, data_dir), ["model"])


def detection_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detection rate per model and attack type. Attack 0 gives the false positive rate.

    `flagged_share` is the micro-average over all rows. `mean_meter_share` is the macro-average, which
    weights every meter equally regardless of how many test rows it has.
    """
    return quality.detection_rates(_load_scored_days(spark, data_dir))


def nest_cluster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-cluster test results into one row per meter, with parallel arrays ordered by cluster."""
    return quality.accuracy_by_cluster(_load_scored_days(spark, data_dir), TREE_MODELS)


def _load_scored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "scored_days")
