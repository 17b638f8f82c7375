"""CSV and JSON Lines readers and writers for exchanging profiles with other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, octet_length, replace, transform

from meterlens.functions.numbers import finite_or_null
from meterlens.functions.text import format_power
from meterlens.scaling.ordering import with_row_number_by_slice
from meterlens.schemas import SCHEMAS

# Profile CSV columns: row number, day, meter id and list of hourly values.
CSV_HEADER = ("", "date", "variable", "power")
EXPORT_ORDER = ("profile_day", "meter_id")


def write_profile_lines(lines_df: DataFrame, path: str, mode: str = "error") -> None:
    """Write `row_no`, `date_text`, `meter_id` and `power_text` to CSV unchanged."""
    lines_df.select("row_no", "date_text", "meter_id", "power_text").toDF(
        *CSV_HEADER
    ).write.csv(
        path,
        mode,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_profile_csv(profiles_df: DataFrame, path: str, mode: str = "error") -> None:
    """Write profiles to CSV with arrays serialized as text. Sorted input stays sorted across files in name order."""
    lines_df = profiles_df.withColumns(
        {
            "date_text": col("profile_day").cast("string"),
            "power_text": format_power(col("power")),
        }
    )
    write_profile_lines(lines_df, path, mode)


def read_profile_csv(
    spark: SparkSession, path: str, *, multi_line: bool | None = None
) -> DataFrame:
    """Read a profile CSV without parsing its text fields, mapping columns by position.

    Files are split across tasks unless quoted fields contain line breaks, which forces each file to be
    read by one task. If `multi_line` is None, a quick scan of the lines detects such line breaks.
    """
    if multi_line is None:
        n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
        multi_line = spark.read.text(path).filter(n_quotes % 2 == 1).count() > 0
    return spark.read.csv(
        path,
        schema=SCHEMAS["profile_csv_rows"],
        header=True,
        escape='"',
        multiLine=multi_line,
    )


def read_numbered_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a profile CSV and add `line_no`, the 1-based record number across all files in name order."""
    return with_row_number_by_slice(
        read_profile_csv(spark, path, multi_line=True),
        col("_metadata.file_name"),
        "line_no",
    )


def write_profile_json(profiles_df: DataFrame, path: str, mode: str = "error") -> None:
    """Write one JSON object per profile. JSON has no NaN or infinity, so those are written as null."""
    profiles_df.select(
        col("meter_id").alias("id"),
        transform("power", finite_or_null).alias("power"),
        concat(col("profile_day").cast("string"), lit(" 00:00:00")).alias("date"),
    ).write.json(path, mode, ignoreNullFields=False)


def read_profile_json(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.json(path, schema="id string, date string, power array<double>")
    return raw_df.toDF("meter_id", "date_text", "power")
