"""Size checks and the session settings that define their thresholds."""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    lit,
    octet_length,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, NumericType

from meterlens.functions.lists import total
from meterlens.storage import materialize

MAX_GROUP_ROWS = "spark.meterlens.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.meterlens.maxBroadcastBytes"
MAX_TRAINING_ROWS = "spark.meterlens.maxTrainingRows"
METER_BUCKETS = "spark.meterlens.meterBuckets"
DEFAULTS = {
    MAX_GROUP_ROWS: 100_000,
    MAX_BROADCAST_BYTES: 32 * 2**20,
    MAX_TRAINING_ROWS: 100_000,
    METER_BUCKETS: 8,
}

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 2_000_000
_FIELD_BYTES = 8

_log = logging.getLogger(__name__)


class GroupSizes(NamedTuple):
    """The total row count and the groups above the size limit. `oversized` is None if there are no such groups.

    Its columns are `_group`, the hash of a group's keys, and `_pieces`, the number of tasks that the group needs.
    """

    n_rows: int
    oversized: DataFrame | None


def setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(DEFAULTS[name])))


def compute_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Count the rows per group. Only partial counts are shuffled, and only two totals are collected to the driver."""
    spark = df.sparkSession
    limit = setting(spark, MAX_GROUP_ROWS)
    if limit < 1:
        raise ValueError(f"{MAX_GROUP_ROWS} must be at least 1, not {limit}.")
    sizes_df = df.groupBy(xxhash64(*keys).alias("_group")).count()
    is_oversized = col("count") > limit
    n_rows, n_oversized = sizes_df.agg(F.sum("count"), count_if(is_oversized)).first()
    if not n_oversized:
        return GroupSizes(n_rows or 0, None)
    _log.info(
        "%d groups by %s have over %d rows and are spread over the cluster",
        n_oversized,
        list(keys),
        limit,
    )
    oversized_df = materialize(
        sizes_df.filter(is_oversized).select(
            "_group", ceil(col("count") / limit).alias("_pieces")
        )
    )
    is_broadcastable = n_oversized * 2 * _FIELD_BYTES < setting(
        spark, MAX_BROADCAST_BYTES
    )
    return GroupSizes(
        n_rows, broadcast(oversized_df) if is_broadcastable else oversized_df
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the rows of groups that fit in one task, the rows of oversized groups (or None), and the total count."""
    n_rows, oversized_df = compute_group_sizes(df, keys)
    if oversized_df is None:
        return df, None, n_rows
    return (
        df.join(oversized_df, oversized_join_condition(keys), "anti"),
        df.join(oversized_df, oversized_join_condition(keys), "semi"),
        n_rows,
    )


def oversized_join_condition(keys: Sequence[str]) -> Column:
    """Return the null-safe condition for joining rows to `GroupSizes.oversized`."""
    return xxhash64(*keys) == col("_group")


def can_broadcast(df: DataFrame) -> bool:
    """Check the data's size against the broadcast limit. Spark's compressed-file estimate is far too low for arrays."""
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) < setting(
        df.sparkSession, MAX_BROADCAST_BYTES
    )


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, lowered for small inputs but enough to use all cores and cap task size."""
    configured = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        n_rows // _MIN_ROWS_PER_TASK,
    )
    return max(
        configured,
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / _MAX_ROWS_PER_TASK),
    )


def choose_core_aligned_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the smallest multiple of the core count that keeps partitions within the per-task row limit."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(n_rows / n_cores / _MAX_ROWS_PER_TASK), 1)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    match data_type:
        case NumericType():
            return lit(_FIELD_BYTES)
        case ArrayType(elementType=element_type):
            payload_bytes = total(
                transform(value, lambda element: _estimate_bytes(element, element_type))
            )
        case _:
            payload_bytes = octet_length(value.cast("string"))
    return _FIELD_BYTES + coalesce(payload_bytes, lit(0))
