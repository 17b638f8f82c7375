"""Wide-format CSV export with one column per meter, for spreadsheets and plotting tools.

A fleet has too many meters to fit in the columns of a single file. Meters are therefore split, in ID
order, into fixed-width sheets, and each sheet is written as one file per month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lead,
    left,
    lit,
    sort_array,
    struct,
    trunc,
)

from meterlens.functions.text import quote_csv_field
from meterlens.scaling.joins import join_lookup
from meterlens.scaling.ordering import with_global_row_number

METERS_PER_SHEET = 128

_FILE_KEY = ("sheet_no", "month_start")


def assign_columns(meters: DataFrame, width: int = METERS_PER_SHEET) -> DataFrame:
    """Assign each distinct meter a 0-based `sheet_no` and a 1-based `column_no`, along with the sheet's `n_columns`."""
    numbered_df = with_global_row_number(meters, ["meter_id"], "place", first=0)
    return numbered_df.selectExpr(
        "meter_id",
        f"int(place div {width}) AS sheet_no",
        f"int(place % {width} + 1) AS column_no",
        f"int(least({width}, {numbered_df.count()} - place div {width} * {width})) AS n_columns",
    )


def write_sheets(
    cells: DataFrame,
    column_map: DataFrame,
    months: Sequence[date],
    path: str,
    mode: str = "error",
) -> None:
    """Write (`meter_id`, `label`, `text`) cells as wide CSV, one line per label. Labels must start with a date in `months`."""
    month = trunc(left("label", lit(10)).cast("date"), "month")
    body = _build_csv_lines(join_lookup(cells, column_map, ["meter_id"])).withColumn(
        "month_start", month
    )
    header_cells = column_map.withColumns(
        {"label": lit("date"), "text": col("meter_id").cast("string")}
    )
    headers = _build_csv_lines(header_cells).withColumn(
        "month_start", explode(lit(list(months)).cast("array<date>"))
    )
    lines = body.withColumn("is_header", lit(False)).unionByName(
        headers.withColumn("is_header", lit(True))
    )
    sort_keys = desc("is_header"), "label"
    next_label = lead("label").over(Window.partitionBy(*_FILE_KEY).orderBy(*sort_keys))
    # Drop headers with no data rows, so that no file is written for a month in which a sheet is empty.
    lines = lines.withColumn("next_label", next_label).filter(
        "NOT is_header OR next_label IS NOT NULL"
    )
    sorted_lines = lines.sortWithinPartitions(*_FILE_KEY, *sort_keys)
    sorted_lines.select(*_FILE_KEY, "line").write.mode(mode).partitionBy(
        *_FILE_KEY
    ).text(path)


def list_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read an export and return each file's data line count and its first and last label."""
    schema = "label string, sheet_no int, month_start date"
    lines = spark.read.csv(path, schema, header=True, escape='"', multiLine=True)
    return lines.groupBy(*_FILE_KEY).agg(
        count("*").alias("n_lines"),
        F.min("label").alias("first_label"),
        F.max("label").alias("last_label"),
    )


def _build_csv_lines(cells: DataFrame) -> DataFrame:
    """Build one CSV line per sheet and label. Gaps are padded with commas, so empty cells need not be materialized."""
    cell = struct("column_no", quote_csv_field(col("text")).alias("field"))
    grouped_df = cells.groupBy("sheet_no", "n_columns", "label").agg(
        sort_array(collect_list(cell)).alias("cells")
    )
    line_expr = """
        label
        || concat_ws('', transform(cells, (cell, i) ->
            repeat(',', cell.column_no - coalesce(get(cells, i - 1).column_no, 0)) || cell.field))
        || repeat(',', n_columns - element_at(cells, -1).column_no)"""
    return grouped_df.select("sheet_no", "label", expr(line_expr).alias("line"))
