"""Ingestion jobs that load raw files into profile tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, struct, trunc, when

from meterlens.functions.lists import total
from meterlens.functions.text import YEARS
from meterlens.functions.times import N_CODED_DAYS
from meterlens.operators import profiles, readings, resampling
from meterlens.scaling.ordering import with_global_row_number
from meterlens.sources import profile_text, raw_files
from meterlens.sources.tables import load_table, store_profiles
from meterlens.sources.upsert import UpsertTable, merge_on
from meterlens.storage import (
    list_name_suffixes,
    new_scratch_path,
    resolve_output_path,
    scratch_folder,
    store_table,
)


def load_coded_files(
    spark: SparkSession, folders: Sequence[str], output: str | None = None
) -> DataFrame:
    """Load directories of coded half-hourly files (`File*.txt`) into a table of daily profiles.

    Writes `profiles`, with a row for every day from a meter's first reading to its last, and
    `rejected`, with the lines missing a meter id or timestamp. A rerun overwrites both.
    """
    lines = raw_files.read_coded_files(spark, folders)
    with _stage_accepted_days(
        readings.validate_coded_lines(lines), lines.columns, output
    ) as days:
        return store_table(
            resampling.fill_missing_days(days, max_span=N_CODED_DAYS),
            "profiles",
            output,
        )


def load_meter_files(
    spark: SparkSession,
    folders: Sequence[str],
    output: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Load per-meter CSV files (`<year>/Apt*.csv`) into daily profiles on a common calendar.

    Writes `profiles`, with a row for every meter and every day in the fleet's date range, its CSV export
    `profiles_csv`, and `rejected`, with the lines missing a timestamp. A rerun overwrites all three.
    Only the directories for `years` are read.
    """
    lines = raw_files.read_meter_files(spark, folders, years)
    with _stage_accepted_days(
        readings.validate_meter_lines(lines, years), lines.columns, output
    ) as days:
        stored_profiles = store_table(
            resampling.fill_missing_days(days, common_calendar=True), "profiles", output
        )
    numbered_profiles = with_global_row_number(
        stored_profiles, profile_text.EXPORT_ORDER, "row_no", first=0
    )
    profile_text.write_profile_csv(
        numbered_profiles,
        resolve_output_path(spark, output, "profiles_csv"),
        "overwrite",
    )
    return stored_profiles


def load_profile_csv(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Load the valid days of a profile CSV into the model input table.

    Writes `day_profiles`, with each day's statistics, label and display id. Lines without a
    meter id, a valid date or a valid power array are dropped and never fail the job.
    """
    return store_profiles(
        profiles.prepare_profile_lines(profile_text.read_profile_csv(spark, path)),
        "day_profiles",
        output,
    )


def number_profiles(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Convert an ingested `profiles` table into the model input table without a CSV round trip.

    Writes `day_profiles`, including invalid days, with string meter ids and row numbers ordered by day and meter.
    """
    source_profiles = (
        spark.read.parquet(path)
        .drop("row_no")
        .withColumn("meter_id", col("meter_id").cast("string"))
    )
    numbered_profiles = with_global_row_number(
        source_profiles, profile_text.EXPORT_ORDER, "row_no", first=0
    )
    return store_profiles(
        numbered_profiles.select(*profiles.PROFILE_COLUMNS), "day_profiles", output
    )


def coded_files_to_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived coded half-hourly files and load them into a table of daily profiles.

    The archive is replayed through the same loader as a new delivery; see `load_coded_files`.
    """
    with scratch_folder(spark, "files") as scratch_dir:
        folders = raw_files.write_coded_files(
            load_table(spark, data_dir, "coded_readings"), scratch_dir
        )
        return load_coded_files(spark, folders, output)


def meter_files_to_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived per-meter CSV files and load them into daily profiles on a common calendar.

    The archive is replayed through the same loader as a new delivery; see `load_meter_files`.
    """
    with scratch_folder(spark, "files") as scratch_dir:
        folders = raw_files.write_meter_files(
            load_table(spark, data_dir, "meter_file_rows"), scratch_dir
        )
        return load_meter_files(spark, folders, output)


def prepare_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived profile CSV and load its valid days into the model input table.

    The archive is replayed through the same loader as a new export; see `load_profile_csv`.
    """
    with scratch_folder(spark, "files") as scratch_dir:
        profile_text.write_profile_lines(
            load_table(spark, data_dir, "profile_csv_rows"), scratch_dir
        )
        return load_profile_csv(spark, scratch_dir, output)


def merge_late_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update a profile table per delivery, merging late-arriving readings by event date.

    Re-sent readings are not deduplicated; they are aggregated with the earlier ones. A rerun with the
    same `output` resumes from the first delivery that has not been applied.
    """
    return apply_deliveries(
        load_table(spark, data_dir, "coded_readings"),
        output or new_scratch_path(spark, "deliveries"),
    )


def apply_deliveries(lines: DataFrame, output: str) -> DataFrame:
    """Upsert each pending delivery of coded lines into the table at `output`, in ascending delivery order.

    The table stores the reading count for each mean, so the result matches a single full load.
    """
    spark = lines.sparkSession
    days = resampling.revisable_profiles(
        readings.decode_coded_lines(lines), "delivery_no"
    )
    days = days.withColumns(
        {"first_delivery": col("delivery_no"), "last_delivery": col("delivery_no")}
    )
    week = trunc("profile_day", "week")
    table = UpsertTable(
        spark, output, days.drop("delivery_no").schema, week, resampling.DAY_KEY
    )
    applied_deliveries = [int(delivery) for delivery in table.applied_batches()]
    merge_fn = merge_on(resampling.DAY_KEY, _merge_late_delivery)

    # Stage all pending deliveries in one write so that the readings are scanned only once.
    with scratch_folder(spark, "pending_deliveries") as staging_dir:
        days.filter(~col("delivery_no").isin(applied_deliveries)).write.partitionBy(
            "delivery_no"
        ).parquet(staging_dir)
        for delivery in sorted(
            list_name_suffixes(spark, staging_dir, "delivery_no="), key=int
        ):
            table.upsert(
                spark.read.schema(table.schema).parquet(
                    f"{staging_dir}/delivery_no={delivery}"
                ),
                merge_fn,
                delivery,
            )

    n_readings = total("counts").cast("bigint").alias("n_readings")
    return table.read().select(
        *resampling.DAY_KEY, "power", n_readings, "first_delivery", "last_delivery"
    )


def _merge_late_delivery(stored: Column, late: Column) -> Column:
    return (
        resampling.revised_day(stored, late)
        .withField("first_delivery", least(stored.first_delivery, late.first_delivery))
        .withField("last_delivery", greatest(stored.last_delivery, late.last_delivery))
    )


@contextmanager
def _stage_accepted_days(
    checked: DataFrame, fields: Sequence[str], output: str | None
) -> Iterator[DataFrame]:
    """Yield the accepted lines as daily profiles and write rejected lines to `output/rejected` with occurrence counts.

    Text parsing is the expensive part of a load. To parse only once, each distinct rejected line passes
    through the daily aggregation as a separate group.
    """
    rejected_record = struct(*fields, "reason")
    flagged_lines = checked.withColumn(
        "rejected", when(col("reason").isNotNull(), rejected_record)
    )
    with scratch_folder(checked.sparkSession, "load") as scratch_dir:
        aggregated = store_table(
            resampling.daily_profiles(flagged_lines, "rejected"),
            "days_and_rejects",
            scratch_dir,
        )
        store_table(
            aggregated.filter(col("rejected").isNotNull()).select(
                "rejected.*", "n_lines"
            ),
            "rejected",
            output,
        )
        yield aggregated.filter(col("rejected").isNull())
