"""Skew-tolerant joins between a large table and a lookup table with one row per join key."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    to_json,
    xxhash64,
)

from meterlens.scaling.limits import (
    can_broadcast,
    compute_group_sizes,
    oversized_join_condition,
)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup table's measured size allows it, otherwise fall back to `salted_join`."""
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an `inner` or `left` shuffle join, salting hot keys to spread their rows over several tasks."""
    df, lookup_df, keys = salt_hot_keys(df, lookup_df, keys)
    # Force a sort-merge join, or Spark may broadcast based on a size estimate that ignores the replicated rows.
    return df.join(lookup_df.hint("merge"), keys, how).drop("_salt")


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys, salted so that the rows for each key fit in one task.

    If any group is oversized, the join keys include a `_salt` column that splits it into buckets. The salt is
    a hash of the whole row, so rows need a unique id. The group's lookup row is replicated for each bucket.
    """
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"Keys are matched by their hash, so {list(keys)} need the same types on both sides."
        )
    oversized_df = compute_group_sizes(df, keys).oversized
    if oversized_df is None:
        return df, lookup_df, list(keys)

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return side_df.join(
            oversized_df, oversized_join_condition(keys), "left"
        ).select(*side_df.columns, salt.alias("_salt"))

    n_buckets = coalesce("_pieces", lit(1))
    row_salt = pmod(_row_hash(df), n_buckets)
    exploded_salt = explode(sequence(lit(0), n_buckets - 1))
    return (
        with_salt(df, row_salt),
        with_salt(lookup_df, exploded_salt),
        [*keys, "_salt"],
    )


def is_hashable(type_name: str) -> bool:
    """Return whether Spark can hash the type. It cannot hash maps or variants, including nested ones."""
    return not re.search(r"(^|[<:])(map<|variant($|[,>]))", type_name)


def _row_hash(df: DataFrame) -> Column:
    return xxhash64(
        *(name if is_hashable(dtype) else to_json(name) for name, dtype in df.dtypes)
    )
