"""Resample readings into hourly series and daily profiles.

Every operator here starts with an aggregation that Spark partially computes before the shuffle. This
bounds each meter's row count by the number of time periods, even for heavily skewed meters.
"""

import math
import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    transform,
    unix_date,
    when,
    zip_with,
)

from meterlens.functions.lists import aggregate_by_index
from meterlens.functions.numbers import combined_mean
from meterlens.functions.profile import (
    HOURS,
    MAX_ZERO_HOURS,
    null_profile,
    is_complete,
    count_zero_hours,
)
from meterlens.functions.times import (
    HOUR_SECONDS,
    truncate_to_date,
    hour_of_day,
    truncate_to_hour,
    periods_since_epoch,
)
from meterlens.scaling.limits import choose_partition_count
from meterlens.storage import materialize

HOUR_KEY = ("meter_id", "hour_ts")
DAY_KEY = ("meter_id", "profile_day")

_GAP_BLOCK_STEPS = 2048


def hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the count and mean of non-null `power` values for each meter and hour with a reading."""
    return _group_by_hour(readings).agg(
        F.count("power").alias("n_readings"), avg("power").alias("power")
    )


def revised_hour(stored: Column, late: Column) -> Column:
    """Merge the stored and late-arriving `hourly_means` structs for the same hour."""
    power = combined_mean(stored.power, stored.n_readings, late.power, late.n_readings)
    return stored.withField("power", power).withField(
        "n_readings", stored.n_readings + late.n_readings
    )


def hourly_sums(
    readings: DataFrame, readings_per_hour: int = 4, max_missing: int = 2
) -> DataFrame:
    """Sum `power` per meter and hour. The sum is null if more than `max_missing` equal intervals have no value."""
    if not 0 < readings_per_hour <= 60 or HOUR_SECONDS % readings_per_hour:
        raise ValueError(
            f"An hour cannot be divided into {readings_per_hour} intervals of a minute or more."
        )
    interval = pmod(
        periods_since_epoch(col("ts"), HOUR_SECONDS // readings_per_hour),
        readings_per_hour,
    ).cast("int")
    presence_bitmap = bit_or(
        call_function("shiftleft", col("power").isNotNull().cast("bigint"), interval)
    )
    n_missing = readings_per_hour - bit_count(presence_bitmap)
    return _group_by_hour(readings).agg(
        n_missing.alias("n_missing"),
        when(n_missing <= max_missing, F.sum("power")).alias("power_sum"),
    )


def daily_profiles(readings: DataFrame, *more_keys: str) -> DataFrame:
    """Compute 24 hourly means per meter and day (null for hours without a value) and the input row count `n_lines`."""
    return _group_by_day(readings, *more_keys).agg(
        _aggregate_per_hour("avg").alias("power"), F.count("*").alias("n_lines")
    )


def revisable_profiles(readings: DataFrame, *more_keys: str) -> DataFrame:
    """Like `daily_profiles`, with per-hour `counts` so that late-arriving readings can be merged in."""
    return _group_by_day(readings, *more_keys).agg(
        _aggregate_per_hour("avg").alias("power"),
        _aggregate_per_hour("count").alias("counts"),
    )


def revised_day(stored: Column, late: Column) -> Column:
    """Merge the stored and late-arriving `revisable_profiles` structs for the same day."""
    power = transform(
        stored.power,
        lambda mean, hour: combined_mean(
            mean, stored.counts[hour], late.power[hour], late.counts[hour]
        ),
    )
    return stored.withField("power", power).withField(
        "counts", zip_with(stored.counts, late.counts, operator.add)
    )


def fill_missing_hours(
    hourly: DataFrame, *, common_calendar: bool = False
) -> DataFrame:
    """Add an empty row for each missing hour in a meter's time range, or the fleet's if `common_calendar` is set."""
    indexed = hourly.withColumn(
        "_step", periods_since_epoch(col("hour_ts"), HOUR_SECONDS)
    )
    filled = _fill_gaps(
        indexed, {"n_readings": lit(0), "power": lit(None)}, common_calendar
    )
    return filled.withColumn(
        "hour_ts", timestamp_seconds(col("_step") * HOUR_SECONDS)
    ).select(*hourly.columns)


def fill_missing_days(
    profiles: DataFrame, *, common_calendar: bool = False, max_span: float = math.inf
) -> DataFrame:
    """Add a null profile for each missing day in a meter's date range, or the fleet's if `common_calendar` is set.

    `max_span` is an upper bound on the number of days the source can represent. It is only an
    optimisation hint: it may skip the handling of long gaps, and never changes the result.
    """
    indexed = profiles.withColumn("_step", unix_date("profile_day"))
    filled = _fill_gaps(indexed, {"power": null_profile()}, common_calendar, max_span)
    return filled.withColumn("profile_day", date_from_unix_date("_step")).select(
        *DAY_KEY, "power"
    )


def count_days_by_validity(profiles: DataFrame) -> DataFrame:
    """Count each meter's calendar days by validation status, assigning invalid days to the first check they fail."""
    power = col("power")
    status = (
        when(array_min(power).isNull(), "empty")
        .when(~is_complete(power), "incomplete")
        .when(array_min(power) < 0, "negative")
        .when(count_zero_hours(power) > MAX_ZERO_HOURS, "zeros")
        .otherwise("valid")
    )
    n_days = (datediff(F.max("profile_day"), F.min("profile_day")) + 1).cast("bigint")
    counts = {
        name: count_if(col("verdict") == name)
        for name in ("incomplete", "negative", "zeros", "valid")
    }
    return (
        profiles.withColumn("verdict", status)
        .groupBy("meter_id")
        .agg(
            n_days.alias("n_days"),
            (n_days - count_if(col("verdict") != "empty")).alias("n_empty"),
            *(count.alias(f"n_{name}") for name, count in counts.items()),
            (counts["valid"] / n_days).alias("valid_share"),
        )
    )


def mean_per_timestamp(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by meter and timestamp, averaging their `power`."""
    return readings.groupBy("meter_id", "ts").agg(avg("power").alias("power"))


def aggregate_fleet_load(readings: DataFrame) -> DataFrame:
    """Compute the reporting and absent meter counts and the total load for each timestamp with a reading."""
    # Grouping sets produce the per-timestamp and per-meter rows in a single pass over the readings.
    totals = materialize(
        mean_per_timestamp(readings)
        .groupingSets([["ts"], ["meter_id"]], "ts", "meter_id")
        .agg(F.count("power").alias("n_reporting"), F.sum("power").alias("total_power"))
    )
    n_absent = totals.agg(F.count("meter_id")).scalar() - col("n_reporting")
    return totals.filter(col("ts").isNotNull()).select(
        "ts", "n_reporting", n_absent.alias("n_absent"), "total_power"
    )


def _group_by_hour(readings: DataFrame) -> GroupedData:
    return readings.groupBy("meter_id", truncate_to_hour(col("ts")).alias("hour_ts"))


def _group_by_day(readings: DataFrame, *more_keys: str) -> GroupedData:
    ts = col("ts")
    return readings.withColumns(
        {"profile_day": truncate_to_date(ts), "hour": hour_of_day(ts)}
    ).groupBy(*DAY_KEY, *more_keys)


def _aggregate_per_hour(agg_function: str) -> Column:
    return aggregate_by_index(
        f"{agg_function}(power) FILTER (WHERE hour = {{i}})", HOURS
    )


def _fill_gaps(
    df: DataFrame,
    fill_values: Mapping[str, Column],
    common_calendar: bool,
    max_span: float = math.inf,
) -> DataFrame:
    """Fill gaps by exploding each row into the steps up to the next row, avoiding a join against a date spine.

    Spark sizes tasks by their input, so long gaps are split into blocks and repartitioned before exploding.
    This costs a second sort, and is skipped if `max_span` steps fit in one block.
    With `common_calendar`, computing the global bounds takes a second pass over the data.
    """
    first_step = last_step = col("_step")
    if common_calendar:
        bounds = df.agg(array(F.min("_step"), F.max("_step"))).scalar()
        first_step, last_step = bounds[0], bounds[1]
    meter_window = Window.partitionBy("meter_id").orderBy("_step")
    start = when(lag("_step").over(meter_window).isNotNull(), col("_step"))
    end = lead("_step").over(meter_window) - 1
    spans = df.withColumns(
        {"_start": coalesce(start, first_step), "_end": coalesce(end, last_step)}
    )
    if max_span > _GAP_BLOCK_STEPS:
        is_long_gap = col("_end") - col("_start") >= _GAP_BLOCK_STEPS
        blocks = (
            spans.filter(is_long_gap)
            .withColumn(
                "_start", explode(sequence("_start", "_end", lit(_GAP_BLOCK_STEPS)))
            )
            .withColumn("_end", least("_end", col("_start") + _GAP_BLOCK_STEPS - 1))
            .repartition(
                choose_partition_count(df.sparkSession, 0), "meter_id", "_start"
            )
        )
        spans = spans.filter(~is_long_gap).unionByName(blocks)
    is_original_row = col("_filled") == col("_step")
    return spans.withColumn("_filled", explode(sequence("_start", "_end"))).select(
        "meter_id",
        col("_filled").alias("_step"),
        *(
            when(is_original_row, col(name)).otherwise(value).alias(name)
            for name, value in fill_values.items()
        ),
    )
