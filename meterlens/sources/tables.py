"""Read input tables and write profiles partitioned by month for partition pruning."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from meterlens.schemas import SCHEMAS
from meterlens.storage import exists, resolve_output_path

# The partition column of stored profiles: the first day of a profile's month.
MONTH_COLUMN = "month"

# Partition predicate: given the first day of a month, returns whether any of that month is needed.
MonthFilter = Callable[[Column], Column]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of `<name>.parquet` in `data_dir`, falling back to the job output `<name>` if only that exists."""
    input_path = table_path(data_dir, name)
    stored_path = f"{data_dir}/{name}"
    return (
        stored_path
        if not exists(spark, input_path) and exists(spark, stored_path)
        else input_path
    )


def load_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    month_filter: MonthFilter | None = None,
) -> DataFrame:
    return read_table(spark, find_table(spark, data_dir, name), name, month_filter)


def read_table(
    spark: SparkSession, path: str, name: str, month_filter: MonthFilter | None = None
) -> DataFrame:
    """Read Parquet from `path` using the schema of the input table `name`.

    If the table is partitioned by month, partitions that do not match `month_filter` are pruned.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return (
        df.filter(month_filter(col(MONTH_COLUMN)))
        if month_filter and MONTH_COLUMN in df.columns
        else df
    ).drop(MONTH_COLUMN)


def store_profiles(
    profiles: DataFrame, name: str, output: str | None = None
) -> DataFrame:
    """Write profiles like `storage.store_table`, but partitioned by month and sorted by meter and day.

    Sorting lets a query for a few meters skip most pages of a partition using Parquet statistics.
    """
    spark = profiles.sparkSession
    path = resolve_output_path(spark, output, name)
    with_month_df = profiles.withColumn(MONTH_COLUMN, trunc("profile_day", "month"))
    sorted_df = with_month_df.sortWithinPartitions(
        MONTH_COLUMN, "meter_id", "profile_day"
    )
    sorted_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partitionBy=MONTH_COLUMN
    )
    return spark.read.schema(profiles.schema).parquet(path).drop(MONTH_COLUMN)
