"""Parse, validate, summarise and filter daily profiles."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    trunc,
    unix_date,
    when,
)

from meterlens.functions.lists import aggregate_by_index, total
from meterlens.functions.numbers import is_finite
from meterlens.functions.profile import (
    HOURS,
    STATISTICS,
    is_complete,
    is_valid,
    count_zero_hours,
)
from meterlens.functions.projection import with_projection_barrier
from meterlens.functions.text import parse_power
from meterlens.functions.times import parse_day

PROFILE_COLUMNS = ("row_no", "meter_id", "profile_day", "power")

# Limits the relative rank error of approximate quantiles to 1/1000.
_QUANTILE_ACCURACY = 1000
# Gives 96 grouping keys per year. Above 128 keys in a task, Spark falls back to sort-based aggregation.
_HOURS_PER_KEY = 3


def valid_days(profiles: DataFrame) -> DataFrame:
    return profiles.filter(is_valid(col("power")))


def filter_complete_days(profiles: DataFrame) -> DataFrame:
    return profiles.filter(is_complete(col("power")))


def select_profiles(
    profiles: DataFrame,
    *,
    after: date | None = None,
    before: date | None = None,
    meter_id: str | int | None = None,
    valid: bool | None = None,
) -> DataFrame:
    """Return the profiles that match all given filters. Both date bounds are exclusive."""
    if after is not None:
        profiles = profiles.filter(col("profile_day") > after)
    if before is not None:
        profiles = profiles.filter(col("profile_day") < before)
    if meter_id is not None:
        profiles = profiles.filter(col("meter_id") == meter_id)
    if valid is not None:
        profiles = profiles.filter(is_valid(col("power")) == valid)
    return profiles


def with_validity(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("is_valid", is_valid(col("power")))


def with_fault_counts(profiles: DataFrame) -> DataFrame:
    """Add `is_valid` and the counts of total, missing, negative and zero values that explain it."""
    power = coalesce("power", array())
    finite_values = col("_finite")
    counts = {
        "n_values": size(power),
        "n_missing": size(power) - size(finite_values),
        "n_negative": size(F.filter(finite_values, lambda value: value < 0)),
        "n_zeros": count_zero_hours(finite_values),
    }
    return with_validity(
        profiles.withColumn("_finite", F.filter(power, is_finite))
        .withColumns(counts)
        .drop("_finite")
    )


def with_statistics(days: DataFrame, array_col: str = "power") -> DataFrame:
    """Add the mean, population standard deviation, minimum and maximum of arrays with no missing values."""
    mean = col("mean_power")
    span = col("max_power") - col("min_power")
    # Scale deviations by the day's range so that squaring them cannot overflow.
    sum_squares = aggregate(
        array_col, lit(0.0), lambda acc, value: acc + F.pow((value - mean) / span, 2)
    )
    # Special-case constant days, since floating-point summation error would give them a tiny nonzero variance.
    return (
        days.withColumns(
            {"min_power": array_min(array_col), "max_power": array_max(array_col)}
        )
        .withColumn(
            "mean_power",
            when(span > 0, total(array_col) / size(array_col)).otherwise(
                col("min_power")
            ),
        )
        .withColumn(
            "std_power",
            when(span > 0, span * sqrt(sum_squares / size(array_col))).otherwise(span),
        )
        .select(*days.columns, *STATISTICS)
    )


def with_null_safe_statistics(profiles: DataFrame) -> DataFrame:
    """Apply `with_statistics` to the finite values of arrays of any length. All four are null if there are none."""
    finite_df = profiles.withColumn("_present", F.filter("power", is_finite))
    return with_statistics(finite_df, "_present").drop("_present")


def with_features(days: DataFrame) -> DataFrame:
    """Replace `power` on complete days with `features`: the 24 hourly values and their four statistics, unscaled."""
    features = concat("power", array(*STATISTICS))
    return (
        with_statistics(days)
        .withColumn("features", features)
        .drop("power", *STATISTICS)
    )


def without_features(days: DataFrame) -> DataFrame:
    """Restore `power` from `features`, reversing `with_features`."""
    return days.withColumn("power", F.slice("features", 1, HOURS)).drop("features")


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Parse `profile_day` and `power` from the lines of a profile CSV. Malformed values become null."""
    parsed = with_projection_barrier(
        profile_day=parse_day(col("date_text")), power=parse_power(col("power_text"))
    )
    return lines.select("*", parsed)


def rejection_reason() -> Column:
    """Return the reason a parsed line fails validation, or null if it is valid."""
    return (
        when(coalesce("meter_id", lit("")) == "", "no_meter")
        .when(col("profile_day").isNull(), "bad_date")
        .when(~is_complete(col("power")), "incomplete_day")
        .when(~is_valid(col("power")), "negative_or_zero_hours")
    )


def prepare_profile_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines of a profile CSV with statistics, an `is_normal` label and a display ID."""
    days = (
        parse_profile_lines(lines)
        .filter(rejection_reason().isNull())
        .select(*PROFILE_COLUMNS)
    )
    return with_statistics(days).withColumns(
        {
            "is_valid": lit(True),
            "is_normal": lit(True),
            "uid": concat_ws("-", "meter_id", "row_no"),
        }
    )


def deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles by meter and day, keeping the one with the highest row number."""
    return profiles.groupBy("meter_id", "profile_day").agg(
        F.max("row_no").alias("row_no"), max_by("power", "row_no").alias("power")
    )


def preview_profiles(profiles: DataFrame, limit: int, *, latest: bool) -> DataFrame:
    """Return the `limit` latest or earliest profiles, ranked from 1. Each task emits only its local top N."""
    sort_key = -unix_date("profile_day") if latest else unix_date("profile_day")
    top_df = profiles.orderBy(sort_key, "meter_id", "row_no").limit(limit)
    ranked_df = top_df.agg(
        sort_array(
            collect_list(struct(sort_key, "meter_id", "row_no", "profile_day", "power"))
        )
    )
    return ranked_df.select(posexplode(ranked_df[0])).select(
        (col("pos") + 1).alias("rank_no"), *(f"col.{name}" for name in PROFILE_COLUMNS)
    )


def count_days(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("meter_id").agg(
        count("*").alias("n_rows"),
        count_distinct("profile_day").alias("n_days"),
        count_if(is_valid(col("power"))).alias("n_valid"),
        F.min("profile_day").alias("first_day"),
        F.max("profile_day").alias("last_day"),
    )


def with_hour_columns(profiles: DataFrame) -> DataFrame:
    """Replace `power` with the columns `h0` to `h23`. Hours past the end of a short array are null."""
    return profiles.selectExpr(
        "*", *(f"get(power, {hour}) AS h{hour}" for hour in range(HOURS))
    ).drop("power")


def unpivot_meter_columns(
    wide_df: DataFrame, meter_columns: Sequence[str], variable_column: str
) -> DataFrame:
    """Unpivot per-meter profile columns into rows, storing the source column name in `variable_column`."""
    id_columns = [column for column in wide_df.columns if column not in meter_columns]
    return wide_df.unpivot(id_columns, list(meter_columns), variable_column, "power")


def stack(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, tagging each row with its `source_table`. Missing columns are null."""
    tagged_dfs = (
        table.select(lit(name).alias("source_table"), "*")
        for name, table in tables.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def estimate_hourly_quartiles(days: DataFrame) -> DataFrame:
    """Compute approximate quartiles per month and hour over complete days.

    Only quantile sketches are shuffled, and each month's merge is spread over several keys of a few hours each.
    """
    quartile_expr = f"percentile_approx(power[first_hour + {{i}}], array(0.25, 0.5, 0.75), {_QUANTILE_ACCURACY})"
    first_hour = explode(lit(list(range(0, HOURS, _HOURS_PER_KEY))))
    exploded_df = days.withColumn(
        "month_start", trunc("profile_day", "month")
    ).withColumn("first_hour", first_hour)
    quartiles_df = exploded_df.groupBy("month_start", "first_hour").agg(
        count("*").alias("n_days"),
        aggregate_by_index(quartile_expr, _HOURS_PER_KEY).alias("hours"),
    )
    return quartiles_df.select("*", posexplode("hours").alias("place", "q")).selectExpr(
        "month_start",
        "first_hour + place AS hour_no",
        "n_days",
        "q[0] AS q25",
        "q[1] AS q50",
        "q[2] AS q75",
    )
