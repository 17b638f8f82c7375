"""Helpers to prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def with_projection_barrier(**columns: Column) -> Column:
    """Project expensive columns so that downstream filters reuse the computed values.

    Predicate pushdown inlines a plain projection's expressions into every filter, so a line would be
    parsed once per predicate. Wrapping the columns in a generator blocks the pushdown.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
