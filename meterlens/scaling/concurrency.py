"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 6


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], arguments: Sequence[T]
) -> list[R]:
    """Call `job` on each argument in a thread pool. A single iterative fit leaves executors idle between steps."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]
