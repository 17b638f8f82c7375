"""Jobs that compute data quality checks and time series directly from raw readings."""

from pyspark.sql import DataFrame, SparkSession

from meterlens.operators import readings, resampling
from meterlens.sources.tables import load_table
from meterlens.storage import materialize


def decode_coded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the accepted lines of all coded files into timestamped readings, the input format for all time series."""
    lines_df = load_table(spark, data_dir, "coded_readings")
    return readings.decode_coded_lines(lines_df).select("meter_id", "ts", "power")


def decode_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode accepted lines of per-meter files into timestamped readings, taking the meter ID from the file name."""
    return readings.decode_meter_lines(load_table(spark, data_dir, "meter_file_rows"))


def meter_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each per-meter file before ingestion, reporting its meter ID, invalid line counts and time range."""
    return readings.audit_meter_files(load_table(spark, data_dir, "meter_file_rows"))


def coded_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivered coded file before ingestion, reporting invalid and duplicate line counts and time range.

    Returns one row per file, including non-data files that ingestion would skip. Lines are duplicates if
    they have the same meter ID and slot code.
    """
    return readings.audit_coded_files(load_table(spark, data_dir, "coded_readings"))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings with mixed or irregular intervals to mean power per meter and hour.

    Hourly windows are start-inclusive and end-exclusive. Missing values are ignored; duplicate, zero and
    negative readings are included.
    """
    return resampling.hourly_means(decode_meter_readings(spark, data_dir))


def resample_hourly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum readings per meter and hour. The sum is null if more than two 15-minute intervals have no value."""
    return resampling.hourly_sums(decode_meter_readings(spark, data_dir))


def align_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of reporting meters, the number of absent meters and the total load per timestamp.

    Multiple readings from one meter in the same second are averaged. A meter counts as absent at every
    timestamp for which it has no value.
    """
    return resampling.aggregate_fleet_load(decode_meter_readings(spark, data_dir))


def fill_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous hourly series over each meter's own time range, so that outages appear as empty hours.

    No values are imputed: an empty hour has `n_readings` 0 and null power.
    """
    return resampling.fill_missing_hours(
        resampling.hourly_means(decode_coded_readings(spark, data_dir))
    )


def fill_common_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly series per meter over the fleet-wide time range, to also expose leading and trailing gaps."""
    return resampling.fill_missing_hours(
        materialize(resample_hourly(spark, data_dir)), common_calendar=True
    )


def valid_day_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days that pass validation for each meter, with the failures broken down by reason.

    Each calendar day in a meter's date range is counted once, in the first matching category: empty,
    incomplete, negative, too many zeros, valid.
    """
    return resampling.count_days_by_validity(
        resampling.daily_profiles(decode_coded_readings(spark, data_dir))
    )


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct counts of reporting meters.

    Both estimates come from one mergeable sketch per day, and have a standard error of 0.8%.
    """
    return readings.estimate_active_meters(decode_coded_readings(spark, data_dir))
