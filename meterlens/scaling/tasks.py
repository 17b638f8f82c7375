"""Temporary config overrides that keep automatically sized tasks small at any data volume.

Spark reads these settings only from the session, so they are set for a `with` block and restored on exit.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# A reading takes about two bytes in Parquet, and up to a hundred in an aggregation.
MAX_SPLIT_BYTES = 8 * 2**20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap input splits at `MAX_SPLIT_BYTES`, as far as the files' row groups allow."""
    configured = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return _override_conf(
        spark,
        (
            {_MAX_PARTITION_BYTES_KEY: str(MAX_SPLIT_BYTES)}
            if configured > MAX_SPLIT_BYTES
            else {}
        ),
    )


def ensure_shuffle_partitions(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Use at least `n_partitions` shuffle partitions, which adaptive query execution coalesces or splits by size."""
    n_partitions = max(n_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    return _override_conf(
        spark,
        {
            _SHUFFLE_PARTITIONS_KEY: str(n_partitions),
            "spark.sql.adaptive.enabled": "true",
        },
    )


def allow_concurrent_writers(
    spark: SparkSession, n_partition_dirs: int
) -> AbstractContextManager[None]:
    """Let a task write to up to `n_partition_dirs` partition directories without first sorting by partition."""
    return _override_conf(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(n_partition_dirs + 1)}
    )


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {
        key: old_value
        for key in values
        if (old_value := spark.conf.get(key)) != values[key]
    }
    try:
        for key in original_conf:
            spark.conf.set(key, values[key])
        yield
    finally:
        for key, old_value in original_conf.items():
            spark.conf.set(key, old_value)
