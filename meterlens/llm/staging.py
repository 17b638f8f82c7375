"""Helpers for staging intermediate tables in shared storage and joining against them."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if

from meterlens.scaling.joins import salted_join
from meterlens.scaling.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, setting
from meterlens.storage import new_scratch_path, scratch_folder

Stage = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_ROWS = 100_000

# Approximate per-row size of Spark's broadcast hash table, even for very narrow rows.
_BROADCAST_ROW_BYTES = 100
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise `rows` as a new Parquet table and read it back.

    This truncates the lineage, so upstream shuffle files are released immediately instead of at the next
    garbage collection. Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    spark = rows.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "staged")
    )
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.option("parquet.block.size", 32 * 2**20).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a version of `staged` whose tables are deleted when the context exits."""
    with scratch_folder(spark, label) as folder:
        yield partial(staged, folder=folder)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a staged table of fixed-width keys if it is small, to avoid shuffling the large table it filters."""
    return (
        broadcast(table)
        if table.count() <= _max_broadcast_rows(table.sparkSession)
        else table
    )


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a staged `lookup` with one fixed-width row per key and the key's count in `rows` as `count_col`.

    A small lookup table is broadcast. Otherwise, hot keys with too many rows for one task are salted.
    """
    spark = rows.sparkSession
    n_keys, n_hot_keys = lookup.agg(
        count("*"), count_if(col(count_col) > setting(spark, MAX_GROUP_ROWS))
    ).first()
    if n_keys <= _max_broadcast_rows(spark):
        return rows.join(broadcast(lookup), key, how)
    return (
        salted_join(rows, lookup, [key], how)
        if n_hot_keys
        else rows.join(lookup, key, how)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _max_broadcast_rows(spark: SparkSession) -> int:
    return min(
        MAX_BROADCAST_ROWS, setting(spark, MAX_BROADCAST_BYTES) // _BROADCAST_ROW_BYTES
    )
