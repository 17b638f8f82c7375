"""Running totals, ranks and exact quantiles for groups too large for a single window partition.

Rows are range-partitioned into contiguous *slices* of the sort order. Each slice is summed in its own
task and then offset by the total of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from meterlens.scaling.joins import salted_join
from meterlens.storage import materialize

SortOrder = Sequence[Column | str]


def with_windowed_running_totals(
    df: DataFrame, keys: Sequence[str], order: SortOrder, count_cols: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total `<col>_so_far` and the group total `<col>_total` for each of `count_cols`.

    Each group is processed in a single task, so group sizes must be known to be bounded.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"{name}_so_far")
            for name in count_cols
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in count_cols),
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: SortOrder, count_cols: Sequence[str]
) -> DataFrame:
    """Like `with_windowed_running_totals`, but for groups of any size. Keys must not be null."""
    # Range boundaries are sampled, so materialize the slices to keep them stable across both reads.
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    slice_keys = [*keys, "_slice"]
    slice_totals_df = sliced_df.groupBy(*slice_keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets_df = with_windowed_running_totals(
        slice_totals_df, keys, ["_slice"], count_cols
    ).select(
        *slice_keys,
        *(
            (col(f"{name}_so_far") - col(name)).alias(f"{name}_so_far")
            for name in count_cols
        ),
        *(f"{name}_total" for name in count_cols),
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(slice_window)
        for name in count_cols
    }
    return (
        sliced_df.join(offsets_df, slice_keys)
        .withColumns(running_totals)
        .drop("_slice")
    )


def with_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str, first: int = 1
) -> DataFrame:
    """Sort globally and add a row number starting at `first`, using a single shuffle. The result stays sorted."""
    return with_row_number_by_slice(
        df.orderBy(*order), spark_partition_id(), output_col, first
    )


def with_row_number_by_slice(
    df: DataFrame, slice_key: Column, output_col: str, first: int = 1
) -> DataFrame:
    """Add a row number ordered by `slice_key`, then by input order within each slice, without shuffling the rows.

    A slice must be contiguous rows of one partition: either the whole partition or a file that is read unsplit.
    """
    sliced_df = materialize(
        df.withColumns({"_slice": slice_key, "_place": monotonically_increasing_id()})
    )
    slice_stats_df = sliced_df.groupBy("_slice").agg(
        count("*").alias("size"), F.min("_place").alias("lowest")
    )
    offsets_df = with_windowed_running_totals(
        slice_stats_df, [], ["_slice"], ["size"]
    ).selectExpr("_slice", "size_so_far - size - lowest AS _offset")
    row_number = col("_place") + col("_offset") + first
    # Safe to broadcast: one offset per partition or file is less than the metadata Spark already keeps for each.
    return sliced_df.join(broadcast(offsets_df), "_slice").select(
        *df.columns, row_number.alias(output_col)
    )


def with_descending_rank(
    df: DataFrame, value_col: str, output_col: str, among: Column | None = None
) -> DataFrame:
    """Rank by a non-null column: 1 plus the count of rows with a higher value, restricted to `among` if given."""
    df = materialize(df)
    count_expr = count("*") if among is None else count_if(among)
    cumulative_df = with_running_totals(
        df.groupBy(value_col).agg(count_expr.alias("count")),
        [],
        [desc(value_col)],
        ["count"],
    )
    ranks_df = cumulative_df.select(
        value_col, (col("count_so_far") - col("count") + 1).alias(output_col)
    )
    return salted_join(df, ranks_df, [value_col]).select(*df.columns, output_col)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles of each group's non-null values, interpolated linearly at zero-based rank p * (n - 1).

    Spark's built-in exact `percentile` would hold all of a group's distinct values in one task.
    """
    counts_df = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    cumulative_df = with_running_totals(counts_df, keys, [value_col], ["count"])

    def quantile(probability: float) -> Column:
        rank = probability * (col("count_total") - 1)
        lower = F.min(when(col("count_so_far") > floor(rank), col(value_col)))
        upper = F.min(when(col("count_so_far") > ceil(rank), col(value_col)))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return cumulative_df.groupBy(*keys).agg(
        *(quantile(probability).alias(name) for name, probability in quantiles.items())
    )
