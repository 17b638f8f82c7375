"""Jobs that validate, summarise, filter and reshape stored daily profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterlens.operators import profiles
from meterlens.operators.profiles import PROFILE_COLUMNS
from meterlens.operators.samples import FIRST_TEST_DAY
from meterlens.plans.inputs import load_profiles, load_valid_days
from meterlens.schemas import FLATS
from meterlens.sources.tables import load_table, store_profiles


def validate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each profile as valid or invalid and include the counts behind each validation rule.

    A valid profile has exactly 24 finite values, no negative values and at most two zeros.
    """
    return profiles.with_fault_counts(load_profiles(spark, data_dir)).drop("power")


def profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profile's mean, standard deviation, minimum and maximum, ignoring missing hours.

    Uses the population standard deviation. All four statistics are null for a profile with no values.
    """
    return profiles.with_null_safe_statistics(load_profiles(spark, data_dir)).drop(
        "power"
    )


def filter_profiles(
    spark: SparkSession,
    data_dir: str,
    after: date | None = date(2016, 1, 1),
    before: date | None = date(2016, 7, 1),
    meter_id: str | None = None,
    valid: bool | None = True,
) -> DataFrame:
    """Filter profiles by exclusive date bounds, meter and validity. Defaults to valid days in early 2016.

    Pass None to disable a filter. `meter_id` must match exactly.
    """
    first_month = (after or date.min).replace(day=1)
    end_date = before or date.max
    profiles_df = load_profiles(
        spark,
        data_dir,
        lambda month: (month >= str(first_month)) & (month < str(end_date)),
    )
    return profiles.select_profiles(
        profiles_df, after=after, before=before, meter_id=meter_id, valid=valid
    )


def expand_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each profile into 24 hourly columns for tools that do not support arrays."""
    return profiles.with_hour_columns(load_profiles(spark, data_dir))


def days_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles per meter to show which meters have enough valid days to train a model.

    `n_rows` and `n_valid` include duplicate days, while `n_days` counts distinct days.
    """
    return profiles.count_days(load_profiles(spark, data_dir))


def latest_profiles(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the most recent stored profiles.

    Ties on date are broken by meter ID (lexicographically), then by row number.
    """
    return profiles.preview_profiles(load_profiles(spark, data_dir), count, latest=True)


def earliest_profiles(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the oldest stored profiles, in the same sort order as the export."""
    return profiles.preview_profiles(
        load_profiles(spark, data_dir), count, latest=False
    )


def approx_hourly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's typical load curve as approximate power quartiles per month and hour.

    Valid days are pooled across all meters. The rank error is at most 0.1% of the month's pooled days.
    """
    return profiles.estimate_hourly_quartiles(load_valid_days(spark, data_dir))


def unpivot_wide_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot profiles from one column per flat to one row per flat and day."""
    return profiles.unpivot_meter_columns(
        load_table(spark, data_dir, "wide_profiles"), FLATS, "flat"
    )


def stack_profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored, exported and labelled profiles by column name, keeping every row.

    No validation is applied. Exported values that cannot be parsed become null, and rows from
    unlabelled sources get a null label.
    """
    exported_df = profiles.parse_profile_lines(
        load_table(spark, data_dir, "profile_csv_rows")
    ).select(*PROFILE_COLUMNS)
    return profiles.stack(
        {
            "day_profiles": load_profiles(spark, data_dir).withColumnRenamed(
                "row_no", "source_id"
            ),
            "profile_csv_rows": exported_df.withColumnRenamed("row_no", "source_id"),
            "labelled_days": load_table(
                spark, data_dir, "labelled_days"
            ).withColumnRenamed("sample_id", "source_id"),
        }
    )


def store_time_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Write valid profiles to the `full`, `train` and `test` tables, then read back and union the two splits."""
    full_df = store_profiles(load_valid_days(spark, data_dir), "full", output)
    is_train = col("profile_day") < first_test_day
    train_df = store_profiles(full_df.filter(is_train), "train", output).withColumn(
        "split_name", lit("train")
    )
    test_df = store_profiles(full_df.filter(~is_train), "test", output).withColumn(
        "split_name", lit("test")
    )
    return train_df.unionByName(test_df)
