"""Missing-value handling for numeric columns. Null, NaN and both infinities are treated as missing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    lit,
    size,
    try_divide,
    when,
    zip_with,
)

from meterlens.functions.lists import total


def is_finite(value: Column) -> Column:
    """Check whether a value is finite (null for null). Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def has_finite_values(values: Column, length: int) -> Column:
    """Check whether an array has exactly `length` elements, all finite. Never returns null."""
    # With no match, `array_contains` returns null rather than false if the array contains a null.
    has_no_missing = ~array_contains(values, math.nan)
    is_bounded = (array_min(values) > -math.inf) & (array_max(values) < math.inf)
    return coalesce((size(values) == length) & has_no_missing & is_bounded, lit(False))


def weighted_mean(values: str, weights: str) -> Column:
    """Return the mean of the `values` array weighted by the `weights` array.

    The result is null if the lengths differ, any element is not finite or the weights sum to zero.
    Skipping failed elements would make the average look better than it is.
    """
    # Invalid input propagates through the sums; `zip_with` pads the shorter array with nulls.
    terms = zip_with(
        values, weights, lambda value, weight: finite_or_null(value) * weight
    )
    return try_divide(total(terms), total(weights))


def combined_mean(
    mean: Column, count: Column, other_mean: Column, other_count: Column
) -> Column:
    """Return the pooled mean of two groups. An empty group has a null mean."""
    return coalesce(
        try_divide(mean * count + other_mean * other_count, count + other_count),
        mean,
        other_mean,
    )
