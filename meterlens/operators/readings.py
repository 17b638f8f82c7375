"""Parse raw input file lines into readings with the columns `meter_id`, `ts` and `power`.

`power` is always finite or null. Lines without a meter ID or a valid timestamp are rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from meterlens.functions.numbers import finite_or_null
from meterlens.functions.projection import with_projection_barrier
from meterlens.functions.text import YEARS, is_coded_file, meter_of_file
from meterlens.functions.times import (
    SLOT_CODE_RANGE,
    truncate_to_date,
    parse_time,
    slot_to_timestamp,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_BITS_PER_WORD = 64


def validate_coded_lines(lines: DataFrame) -> DataFrame:
    """Decode all lines of coded files and add a rejection `reason`, which is null for valid lines."""
    reason = when(col("meter_id").isNull(), "no_meter").when(
        ~_has_meter_and_slot(), "bad_slot_code"
    )
    decoded_columns = {
        "ts": slot_to_timestamp(col("slot_code")),
        "power": finite_or_null(col("power")),
        "reason": reason,
    }
    return lines.withColumns(decoded_columns)


def decode_coded_lines(lines: DataFrame) -> DataFrame:
    """Decode the valid lines of coded files into readings, preserving extra columns such as the delivery."""
    return validate_coded_lines(lines.filter(_has_meter_and_slot())).drop(
        "slot_code", "reason"
    )


def validate_meter_lines(lines: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Decode all lines of meter files and add a rejection `reason`, which is null for valid lines."""
    parsed_columns = with_projection_barrier(
        meter_id=meter_of_file(col("file_path"), years), ts=parse_time(col("time_text"))
    )
    reason = when(col("meter_id").isNull(), "stray_file").when(
        col("ts").isNull(), "bad_time"
    )
    return lines.select("*", parsed_columns).withColumns(
        {"power": finite_or_null(col("power")), "reason": reason}
    )


def decode_meter_lines(lines: DataFrame) -> DataFrame:
    """Decode the valid lines of meter files into readings, combining each meter's files across years."""
    return (
        validate_meter_lines(lines)
        .filter(col("reason").isNull())
        .select("meter_id", "ts", "power")
    )


def audit_coded_files(lines: DataFrame) -> DataFrame:
    """Report each file's rejected, missing, negative and duplicate line counts, meter count and time range.

    Duplicates are counted with a bitmap of one bit per slot. This pre-aggregates each meter's lines before
    the shuffle, whereas an exact distinct count would shuffle every line.
    """
    is_accepted = _has_meter_and_slot()
    slot_code = when(is_accepted, col("slot_code"))
    power = finite_or_null(col("power"))
    slot_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), slot_code % _BITS_PER_WORD
    )
    partial_stats = lines.groupBy(
        "file_name",
        when(is_accepted, col("meter_id")).alias("meter"),
        floor(slot_code / _BITS_PER_WORD),
    ).agg(
        count("*").alias("n_rows"),
        count_if(~is_accepted).alias("n_rejected"),
        count_if(is_accepted & power.isNull()).alias("n_missing"),
        count_if(is_accepted & (power < 0)).alias("n_negative"),
        (count(slot_code) - coalesce(bit_count(bit_or(slot_bit)), lit(0))).alias(
            "n_repeats"
        ),
        F.min(slot_to_timestamp(slot_code)).alias("first_ts"),
        F.max(slot_to_timestamp(slot_code)).alias("last_ts"),
    )
    return partial_stats.groupBy("file_name").agg(
        is_coded_file(col("file_name")).alias("is_data_file"),
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", "n_rejected", "n_missing", "n_negative", "n_repeats")
        ),
        count_distinct("meter").alias("n_meters"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def audit_meter_files(lines: DataFrame) -> DataFrame:
    """Count each file's rejected lines, and the missing and negative values among its accepted lines.

    A file with an unrecognised path has a null `meter_id`, and all of its lines are rejected.
    """
    is_accepted = col("reason").isNull()
    lines_by_file = validate_meter_lines(lines).groupBy("file_path", "meter_id")
    return lines_by_file.agg(
        count("*").alias("n_rows"),
        count("reason").alias("n_rejected"),
        count_if(is_accepted & col("power").isNull()).alias("n_missing"),
        count_if(is_accepted & (col("power") < 0)).alias("n_negative"),
        F.min(when(is_accepted, col("ts"))).alias("first_ts"),
        F.max(when(is_accepted, col("ts"))).alias("last_ts"),
    )


def distinct_meters(df: DataFrame) -> DataFrame:
    return df.select("meter_id").filter(col("meter_id").isNotNull()).distinct()


def estimate_active_meters(readings: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct meter counts from one HyperLogLog sketch per day."""
    daily_sketches = readings.groupBy(
        truncate_to_date(col("ts")).alias("profile_day")
    ).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("meter_id", _SKETCH_BITS).alias("meters"),
    )
    # The unpartitioned window is safe: it holds one row per calendar day, regardless of fleet size.
    cumulative_sketch = hll_union_agg("meters").over(Window.orderBy("profile_day"))
    return daily_sketches.select(
        "profile_day",
        "n_rows",
        hll_sketch_estimate("meters").alias("active_meters"),
        hll_sketch_estimate(cumulative_sketch).alias("meters_so_far"),
    )


def _has_meter_and_slot() -> Column:
    slot_code = col("slot_code")
    return (
        col("meter_id").isNotNull()
        & slot_code.isNotNull()
        & slot_code.between(*SLOT_CODE_RANGE)
    )
