"""Arithmetic on small numeric array columns."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    hypot,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def total(values: Column | str) -> Column:
    """Return the sum of an array as a double, or null if any element is null."""
    return F.aggregate(values, lit(0.0), lambda acc, x: acc + x)


def elementwise_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two arrays element-wise."""
    return zip_with(left, right, operator.mul)


def squared_norm(vector: Column | str) -> Column:
    return F.aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def length(vector: Column | str) -> Column:
    """Return the Euclidean norm, using `hypot` to avoid overflow from squaring."""
    return F.aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))


def squared_distances(point: Column | str, centres: Column | str) -> Column:
    """Return the squared Euclidean distance from `point` to each array in `centres`."""
    return transform(
        centres, lambda centre: squared_norm(zip_with(point, centre, operator.sub))
    )


def collect_in_order(
    position: str, value: Column | str, where: Column | None = None
) -> Column:
    """Collect a small group's values into an array sorted by `position`, preserving nulls."""
    value = col(value) if isinstance(value, str) else value
    element = struct(col(position).alias("position"), value.alias("value"))
    return sort_array(collect_list(element if where is None else when(where, element)))[
        "value"
    ]


def aggregate_by_index(aggregate: str, size: int) -> Column:
    """Build an array from the SQL template `aggregate`, substituting 0 to `size - 1` for `{i}`.

    Unlike `collect_list`, these aggregates have fixed-size buffers, which Spark combines before the shuffle.
    """
    return expr(f"array({', '.join(aggregate.format(i=i) for i in range(size))})")
