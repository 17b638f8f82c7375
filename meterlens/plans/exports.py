"""Export jobs for downstream tools. Each job reads back the files it wrote and returns the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, sequence, trunc

from meterlens.functions.text import format_power
from meterlens.functions.times import truncate_to_date, format_time
from meterlens.operators import profiles, readings, resampling
from meterlens.plans.inputs import load_profiles
from meterlens.scaling.concurrency import run_concurrently
from meterlens.sources import profile_text, wide_csv
from meterlens.sources.tables import load_table
from meterlens.storage import resolve_output_path, scratch_folder, store_table


def export_profile_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every profile as one JSON object with id, power and date.

    Writes `profiles_json` in JSON Lines format. Missing hours are written as null.
    """
    path = resolve_output_path(spark, output, "profiles_json")
    profile_text.write_profile_json(load_profiles(spark, data_dir), path, "overwrite")
    return profile_text.read_profile_json(spark, path)


def export_profile_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every profile as CSV, sorted by day and meter. `line_no` is the record's position in the export."""
    path = resolve_output_path(spark, output, "profiles_csv")
    sorted_profiles = load_profiles(spark, data_dir).orderBy(
        *profile_text.EXPORT_ORDER, "row_no"
    )
    profile_text.write_profile_csv(sorted_profiles, path, "overwrite")
    numbered_lines = profile_text.read_numbered_profile_csv(spark, path)
    # Stored profiles never have a null meter id, so an empty CSV field represents an empty string.
    meter_id = coalesce("meter_id", lit("")).alias("meter_id")
    return profiles.parse_profile_lines(numbered_lines).select(
        "line_no", "row_no", meter_id, "profile_day", "power"
    )


def export_meter_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the distinct meter ids in the coded readings as CSV, and return them with their total count."""
    path = resolve_output_path(spark, output, "meter_ids")
    meters = readings.distinct_meters(load_table(spark, data_dir, "coded_readings"))
    meters.write.csv(path, mode="overwrite", header=True)
    exported = spark.read.csv(path, schema=meters.schema, header=True)
    return exported.withColumn("n_meters", exported.agg(count("*")).scalar())


def export_wide_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    meters_per_sheet: int = wide_csv.METERS_PER_SHEET,
) -> DataFrame:
    """Export readings by timestamp and daily profiles by day as wide tables with one column per meter.

    `readings` and `profiles` are directories of CSV sheets, and `columns` maps each meter to its sheet
    and column. Returns one row per file.
    """
    decoded = readings.decode_meter_lines(
        load_table(spark, data_dir, "meter_file_rows")
    )
    with scratch_folder(spark, "wide_export") as scratch_dir:
        decoded = store_table(decoded, "readings", scratch_dir)
        column_mapping = store_table(
            wide_csv.assign_columns(
                readings.distinct_meters(decoded), meters_per_sheet
            ),
            "columns",
            output,
        )
        cells_by_table = _build_cells_by_table(decoded)
        months = _collect_month_range(decoded)

        def export_table(name: str) -> tuple[str, DataFrame]:
            path = resolve_output_path(spark, output, name)
            wide_csv.write_sheets(
                cells_by_table[name], column_mapping, months, path, "overwrite"
            )
            return name, wide_csv.list_sheets(spark, path)

        files = profiles.stack(
            dict(run_concurrently(spark, export_table, list(cells_by_table)))
        )
    sheet_stats = column_mapping.groupBy("sheet_no").agg(
        count("*").alias("n_meters"),
        F.min("meter_id").alias("first_meter"),
        F.max("meter_id").alias("last_meter"),
    )
    return files.join(sheet_stats, "sheet_no").select(
        *files.columns, "n_meters", "first_meter", "last_meter"
    )


def _build_cells_by_table(decoded: DataFrame) -> dict[str, DataFrame]:
    mean_readings = resampling.mean_per_timestamp(decoded)
    days = resampling.fill_missing_days(
        resampling.daily_profiles(decoded), common_calendar=True
    )
    cells_by_table = {
        "readings": mean_readings.select(
            "meter_id", format_time(col("ts")), col("power").cast("string")
        ),
        "profiles": days.select(
            "meter_id", col("profile_day").cast("string"), format_power(col("power"))
        ),
    }
    return {
        name: cells.toDF("meter_id", "label", "text")
        for name, cells in cells_by_table.items()
    }


def _collect_month_range(decoded: DataFrame) -> list[date]:
    month = trunc(truncate_to_date(col("ts")), "month")
    return (
        decoded.agg(
            sequence(F.min(month), F.max(month), expr("INTERVAL 1 MONTH"))
        ).first()[0]
        or []
    )
