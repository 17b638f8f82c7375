"""Validation of daily load profiles. A profile is an array of hourly mean power, starting at hour 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    array_repeat,
    lit,
    rint,
    size,
    transform,
    when,
)

from meterlens.functions.numbers import has_finite_values

HOURS = 24
MAX_ZERO_HOURS = 2
STATISTICS = ("mean_power", "std_power", "min_power", "max_power")
N_FEATURES = HOURS + len(STATISTICS)

# The rounding resolution is about one microwatt.
_ROUNDING_STEPS_PER_KW = 2.0**30


def is_complete(power: Column) -> Column:
    """Check whether every hour has a finite value. This is the only requirement for scoring a day."""
    return has_finite_values(power, HOURS)


def is_valid(power: Column) -> Column:
    """Check whether a day is usable as normal consumption: complete, non-negative and at most two hours at zero."""
    return (
        is_complete(power)
        & (array_min(power) >= 0)
        & (count_zero_hours(power) <= MAX_ZERO_HOURS)
    )


def count_zero_hours(power: Column) -> Column:
    return size(power) - size(array_remove(power, 0.0))


def round_power(power: Column) -> Column:
    """Round off floating-point noise in the means, which depends on summation order and could change a tree split."""

    def round_value(value: Column) -> Column:
        needs_rounding = F.abs(value) < 2**52 / _ROUNDING_STEPS_PER_KW
        return when(
            needs_rounding,
            rint(value * _ROUNDING_STEPS_PER_KW) / _ROUNDING_STEPS_PER_KW,
        ).otherwise(value)

    return transform(power, round_value)


def null_profile() -> Column:
    return array_repeat(lit(None).cast("double"), HOURS)
