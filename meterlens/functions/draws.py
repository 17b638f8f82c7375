"""Deterministic, hash-based random numbers.

Each value is a hash of the seed, a purpose label and the row key. Unlike `rand`, it does not depend on
partitioning or row order, so reruns and task retries produce the same values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    lit,
    pmod,
    shiftrightunsigned,
    transform,
    xxhash64,
)

DEFAULT_SEED = 42

_FRACTION_BITS = 53


def random_key(seed: int, purpose: str, *row_key: Column | str) -> Column:
    """Return a pseudorandom 64-bit hash that is independent across seeds, purposes and rows."""
    return xxhash64(lit(f"{seed}/{purpose}"), *row_key)


def uniform(key: Column, low: float = 0.0, high: float = 1.0) -> Column:
    return low + shiftrightunsigned(key, 64 - _FRACTION_BITS) * (
        (high - low) / 2**_FRACTION_BITS
    )


def random_int(key: Column, low: int, high: Column | int) -> Column:
    """Return a random integer between `low` and `high`, inclusive."""
    return (low + pmod(key, high - low + 1)).cast("int")


def random_uniform_array(key: Column, length: int, low: float, high: float) -> Column:
    """Return an array of independent uniform samples derived from a single key."""
    return transform(
        array_repeat(key, length),
        lambda x, index: uniform(xxhash64(x, index), low, high),
    )
