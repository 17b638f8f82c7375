"""Simulated tampering attacks and labelled training datasets for the detectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterlens.functions.draws import DEFAULT_SEED
from meterlens.operators import samples, tampering
from meterlens.operators.profiles import with_features, with_statistics
from meterlens.operators.tampering import Attack
from meterlens.plans.inputs import load_labelled_samples, load_valid_days
from meterlens.sources.tables import load_table
from meterlens.storage import store_table

_DAY = ("row_no", "meter_id", "profile_day")


def attack_scale(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Scale down each valid day by a single random factor."""
    return _load_tampered_days(Attack.SCALE, spark, data_dir, seed).select(
        *_DAY, "factor", "power"
    )


def attack_zero_window(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Zero out a random window of 4 to 23 hours in each valid day to simulate a meter bypass."""
    return _load_tampered_days(Attack.ZERO_WINDOW, spark, data_dir, seed).select(
        *_DAY, "start_hour", "n_hours", "power"
    )


def attack_hourly_scale(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Scale down each hour of each valid day by an independent random factor."""
    return _load_tampered_days(Attack.HOURLY_SCALE, spark, data_dir, seed).select(
        *_DAY, "factors", "power"
    )


def attack_scaled_mean(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replace each hour of each valid day with a random fraction of the daily mean."""
    tampered_df = _load_tampered_days(Attack.SCALED_MEAN, spark, data_dir, seed)
    return tampered_df.select(
        *_DAY, col("honest_mean").alias("mean_power"), "factors", "power"
    )


def attack_flat_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each hour of each valid day with the daily mean, which hides the peaks."""
    return _load_tampered_days(Attack.FLAT_MEAN, spark, data_dir).select(*_DAY, "power")


def attack_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse the hourly values of each valid day, which shifts load to other times."""
    return _load_tampered_days(Attack.REVERSE, spark, data_dir).select(*_DAY, "power")


def inject_theft(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Create one labelled copy of each valid day using a random attack, and recompute its statistics.

    `copy_no` is the negated row number, so copies do not collide with their originals when stored
    in the same table.
    """
    tampered_df = tampering.apply_attack(
        load_valid_days(spark, data_dir), tampering.random_attack(seed), seed
    )
    return with_statistics(
        tampered_df.selectExpr(
            *_DAY, "-row_no AS copy_no", "false AS is_normal", "attack", "power"
        )
    )


def hidden_energy_by_attack(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the unreported energy per meter and attack type.

    All six attacks are applied to every valid day. The last two leave the daily total unchanged, since
    they only redistribute energy between hours.
    """
    return tampering.compute_unreported_energy(load_valid_days(spark, data_dir), seed)


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a balanced training set with features and labels for each valid day and one tampered copy."""
    balanced_df = tampering.with_tampered_copies(load_valid_days(spark, data_dir), seed)
    return store_table(with_features(balanced_df), "training_set", output)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert labelled days to model input: 28 features and a label that is 1 for tampered days.

    Days with a null label or a missing hour are dropped. Zero and negative values are kept, because
    tampering produces them.
    """
    return load_labelled_samples(spark, data_dir)


def random_split(
    spark: SparkSession,
    data_dir: str,
    share: float = samples.TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create a reproducible random train/test split of the labelled rows.

    Rows are assigned independently, so a day and its tampered copy can end up in different splits.
    """
    split_df = samples.split_randomly(
        load_table(spark, data_dir, "labelled_days"),
        "sample_id",
        share=share,
        seed=seed,
    )
    return split_df.select(
        "sample_id", "meter_id", "profile_day", "is_normal", samples.split_name()
    )


def _load_tampered_days(
    attack: Attack, spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    return tampering.apply_attack(
        load_valid_days(spark, data_dir), lit(attack.value), seed
    )
