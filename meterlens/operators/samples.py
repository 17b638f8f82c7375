"""Build model input with the columns `sample_id`, `features`, `true_label` (1 is tampered) and `is_train`."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from meterlens.functions.draws import DEFAULT_SEED, random_key, uniform
from meterlens.functions.profile import is_complete, is_valid
from meterlens.operators.profiles import filter_complete_days, with_features
from meterlens.operators.tampering import (
    ATTACKS_WITH_NONE,
    Attack,
    random_attack,
    apply_attack,
    with_tampered_copies,
)

TRAIN_FRACTION = 0.7
FIRST_TEST_DAY = date(2016, 7, 1)


def labelled_samples(labelled_days: DataFrame) -> DataFrame:
    """Build samples from the complete days with a non-null `is_normal` label."""
    days = filter_complete_days(labelled_days).filter(col("is_normal").isNotNull())
    return (
        with_features(days)
        .withColumn("true_label", (~col("is_normal")).cast("int"))
        .drop("is_normal")
    )


def build_balanced_samples(days: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build two samples with the same `sample_id` from each valid day: the original and a tampered copy."""
    return with_features(with_tampered_copies(days, seed)).withColumnRenamed(
        "row_no", "sample_id"
    )


def build_detection_samples(
    profiles: DataFrame, first_test_day: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build balanced training samples from valid historical days, and unmodified samples from complete test days."""
    samples = build_balanced_samples(_split_usable_days(profiles, first_test_day), seed)
    return samples.filter(col("is_train") | (col("true_label") == 0))


def build_backtest_samples(
    profiles: DataFrame, first_test_day: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Like `build_detection_samples`, with an additional copy of each test day for every `attack`."""
    training_attacks = array(lit(Attack.NONE.value), random_attack(seed))
    attacks = when(col("is_train"), training_attacks).otherwise(
        lit(list(ATTACKS_WITH_NONE))
    )
    days = _split_usable_days(profiles, first_test_day)
    label = (col("attack") != Attack.NONE.value).cast("int").alias("true_label")
    samples = apply_attack(days, explode(attacks), seed).select(
        *days.columns, label, "attack"
    )
    return with_features(samples).withColumnRenamed("row_no", "sample_id")


def split_randomly(
    samples: DataFrame,
    *row_key: str,
    share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign `is_train` per `row_key` value, so rows with the same key land in the same split."""
    return samples.withColumn(
        "is_train", uniform(random_key(seed, "split", *row_key)) < share
    )


def split_by_time(
    samples: DataFrame, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    return samples.withColumn("is_train", col("profile_day") < first_test_day)


def split_name() -> Column:
    return when(col("is_train"), "train").otherwise("test").alias("split_name")


def _split_usable_days(profiles: DataFrame, first_test_day: date) -> DataFrame:
    power = col("power")
    is_usable = when(col("is_train"), is_valid(power)).otherwise(is_complete(power))
    return split_by_time(profiles, first_test_day).filter(is_usable)
