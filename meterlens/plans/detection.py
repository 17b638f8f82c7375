"""Production-style detection jobs that train on historical days and score later days.

`score` is the estimated probability of tampering. A day is flagged as suspect when its score exceeds 0.5.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from meterlens.functions.draws import DEFAULT_SEED
from meterlens.models import clustering, forests, pooled_classifiers
from meterlens.models.detectors import (
    METER_NETWORK,
    TREE_DETECTORS,
    Detector,
    fit_and_score,
)
from meterlens.models.experiments import valid_days_by_meter
from meterlens.operators.profiles import filter_complete_days, with_features
from meterlens.operators.quality import is_suspect
from meterlens.operators.samples import (
    FIRST_TEST_DAY,
    build_detection_samples,
    build_backtest_samples,
    split_by_time,
)
from meterlens.operators.tampering import Attack
from meterlens.plans.inputs import (
    load_labelled_samples,
    load_labelled_samples_by_meter,
    load_profiles,
)
from meterlens.scaling.groups import Groups
from meterlens.scaling.ordering import with_descending_rank
from meterlens.sources.tables import read_table
from meterlens.storage import store_table


def fleet_decision_tree(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train one decision tree on the labelled days of all meters and score the test period."""
    return _predict_with_fleet_model(spark, data_dir, Detector("dtc"), first_test_day)


def fleet_random_forest(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train one random forest on the labelled days of all meters and score the test period."""
    return _predict_with_fleet_model(spark, data_dir, Detector("rfc"), first_test_day)


def fleet_boosted_trees(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train one gradient-boosted model on the labelled days of all meters and score the test period."""
    return _predict_with_fleet_model(spark, data_dir, Detector("gbt"), first_test_day)


def fleet_mlp(
    spark: SparkSession,
    data_dir: str,
    first_test_day: date = FIRST_TEST_DAY,
    hidden: Sequence[int] = METER_NETWORK.hidden,
) -> DataFrame:
    """Train one neural network on the labelled days of all meters and score the test period."""
    return _predict_with_fleet_model(
        spark, data_dir, Detector("mlp", hidden=tuple(hidden)), first_test_day
    )


def meter_tree_predictions(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train three tree models per meter on its labelled days before `first_test_day` and score the test period.

    Returns one row per test day and model. Meters with no training days get null scores.
    """
    scored = fit_and_score(
        _load_time_split_by_meter(spark, data_dir, first_test_day), TREE_DETECTORS
    )
    return scored.select(
        "sample_id", "model", "meter_id", "true_label", "score", _prediction_column()
    )


def routed_cluster_predictions(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Test cluster-then-classify without leakage by routing each day on its observed, possibly tampered, values.

    Clusters are fitted on each meter's normal training days, then a random forest is fitted on each cluster's
    training days. Meters with no normal training days have no clusters and get null scores.
    """
    is_normal_train_day = col("is_train") & (col("true_label") == 0)
    meter_groups = _load_time_split_by_meter(spark, data_dir, first_test_day)
    meter_groups = meter_groups.transform(
        lambda samples: samples.withColumn("is_known_honest", is_normal_train_day)
    )
    assignments = clustering.assign_day_clusters(
        meter_groups, learn_from="is_known_honest"
    )
    cluster_groups = assignments.transform(
        lambda df: df.filter("cluster_no IS NOT NULL OR NOT is_train")
    )
    scored = fit_and_score(cluster_groups, [Detector("rfc")])
    return scored.select(
        "sample_id",
        "meter_id",
        "true_label",
        "cluster_no",
        "score",
        _prediction_column(),
    )


def score_new_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_new_day: date = FIRST_TEST_DAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save one random forest per meter on its history, then reload it to score the meter's new days.

    Writes `forests` and `scores`. Training uses only valid days, but new days only have to be complete,
    because runs of zeros are a sign of tampering. Meters with no history get null scores.
    """
    profiles = load_profiles(spark, data_dir)
    is_new = col("profile_day") >= first_new_day
    models = store_table(
        forests.fit_forests(valid_days_by_meter(profiles.filter(~is_new)), seed),
        "forests",
        output,
    )
    return _store_scores(profiles.filter(is_new), models, output)


def score_with_saved_forests(
    spark: SparkSession,
    profiles_path: str,
    forests_path: str,
    output: str | None = None,
) -> DataFrame:
    """Score every complete day of a profile table using the `forests` table written by `score_new_days`."""
    return _store_scores(
        read_table(spark, profiles_path, "day_profiles"),
        spark.read.parquet(forests_path),
        output,
    )


def rank_suspect_meters(
    spark: SparkSession,
    data_dir: str,
    first_new_day: date = FIRST_TEST_DAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank meters for inspection by the fraction of new days flagged by each meter's gradient-boosted model.

    Returns one row per meter that has both historical and new days. Ties get the same rank.
    """
    meter_groups = Groups.of(load_profiles(spark, data_dir), ["meter_id"])
    samples = meter_groups.transform(
        lambda profiles: build_detection_samples(profiles, first_new_day, seed)
    )
    flag_stats = (
        fit_and_score(samples, [Detector("gbt")], seed)
        .filter(col("n_train") > 0)
        .groupBy("meter_id", expr("n_train div 2 AS n_history"))
        .agg(count("*").alias("n_new"), count_if(is_suspect()).alias("n_flagged"))
        .withColumn("flagged_share", col("n_flagged") / col("n_new"))
    )
    return with_descending_rank(flag_stats, "flagged_share", "rank_no")


def backtest_theft_detection(
    spark: SparkSession,
    data_dir: str,
    first_new_day: date = FIRST_TEST_DAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Simulate each attack on every meter's new days and report its random forest's alarm rate and first alarm day.

    Returns one row per attack (0 for no attack) and meter that has both historical and new days. `rank_no` is the
    inspection rank the meter would have if it were the only one attacked and all other readings were unchanged.
    """
    meter_groups = Groups.of(load_profiles(spark, data_dir), ["meter_id"])
    # The seven variants of each day are generated after the shuffle and scored in the task that trains the forest.
    samples = meter_groups.transform(
        lambda profiles: build_backtest_samples(profiles, first_new_day, seed)
    )
    flagged_share = col("flagged_share")
    is_baseline = col("attack") == Attack.NONE.value
    flag_stats = (
        fit_and_score(
            samples, [Detector("rfc")], seed, carried=("attack", "profile_day")
        )
        .filter(col("n_train") > 0)
        .groupBy("meter_id", "attack", expr("n_train div 2 AS n_history"))
        .agg(
            count("*").alias("n_new"),
            count_if(is_suspect()).alias("n_flagged"),
            (count_if(is_suspect()) / count("*")).alias("flagged_share"),
            F.min(when(is_suspect(), col("profile_day"))).alias("first_alarm_day"),
        )
    )
    ranked = with_descending_rank(
        flag_stats, "flagged_share", "rank_no", among=is_baseline
    )
    is_below_baseline = (
        F.max(when(is_baseline, flagged_share)).over(Window.partitionBy("meter_id"))
        > flagged_share
    )
    return ranked.withColumn("rank_no", col("rank_no") - is_below_baseline.cast("int"))


def _predict_with_fleet_model(
    spark: SparkSession, data_dir: str, detector: Detector, first_test_day: date
) -> DataFrame:
    samples = split_by_time(load_labelled_samples(spark, data_dir), first_test_day)
    model = pooled_classifiers.fit_classifier(
        samples.filter("is_train"), detector.model, detector.hidden
    )
    scored = pooled_classifiers.score(model, samples.filter("NOT is_train"))
    return scored.select(
        "sample_id", "meter_id", "true_label", "score", _prediction_column()
    )


def _store_scores(
    profiles: DataFrame, models: DataFrame, output: str | None
) -> DataFrame:
    scored = forests.score_with_forests(
        with_features(filter_complete_days(profiles)), models
    )
    return store_table(scored.withColumn("is_suspect", is_suspect()), "scores", output)


def _load_time_split_by_meter(
    spark: SparkSession, data_dir: str, first_test_day: date
) -> Groups:
    meter_groups = load_labelled_samples_by_meter(spark, data_dir)
    return meter_groups.transform(
        lambda samples: split_by_time(samples, first_test_day)
    )


def _prediction_column() -> Column:
    return is_suspect().cast("int").alias("prediction")
