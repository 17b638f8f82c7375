"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with each 64-bit minimum compressed to 16 bits.

The leading bits of a hash select a bucket. Each bucket's register stores the leading-zero count of its
minimum hash plus one, and the ten bits after the first set bit. An empty bucket stores 0. A serialised
sketch is the set's cardinality in four bytes, followed by the registers.
"""

import numpy as np
import pyarrow as pa

from meterlens.llm.batches import (
    to_blobs,
    combine_hashes,
    from_blobs,
    segment_ids,
    run_offsets,
)

BUCKET_BITS, MANTISSA_BITS = 8, 10
N_BUCKETS = 2**BUCKET_BITS

# Maximum false-negative rate of LSH banding for a pair exactly at the similarity threshold.
MAX_MISS_RATE = 1e-6

_FLOAT_BITS = 53
_STANDARD_ERRORS = 5
_INVERSE_POWERS_OF_TWO = 0.5 ** np.arange(24)
# For each bucket, the order in which to probe for a non-empty register during densification.
_DENSIFICATION_ORDER = (
    combine_hashes(*(np.indices((N_BUCKETS, N_BUCKETS), np.uint64) + np.uint64(1)))
    .argsort(axis=1)
    .astype(np.uint8)
)


def compute_registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each sorted set of 64-bit hashes."""
    register_idx = segment_ids(offsets) * N_BUCKETS + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int64)
    min_idx = run_offsets(register_idx)[:-1]
    remaining_bits = hashes[min_idx] << np.uint64(BUCKET_BITS) >> np.uint64(
        64 - _FLOAT_BITS
    ) | np.uint64(1)
    fraction, exponent = np.frexp(remaining_bits.astype(float))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, N_BUCKETS), np.uint16)
    registers.flat[register_idx[min_idx]] = (
        _FLOAT_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def serialise_sketches(registers: np.ndarray, sizes: np.ndarray) -> pa.Array:
    rows = np.hstack([sizes.astype(np.uint32)[:, None].view(np.uint16), registers])
    return to_blobs(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])


def choose_band_width(threshold: float) -> int:
    """Return the most registers per band that satisfy `MAX_MISS_RATE`. Wider bands give fewer false positives."""
    widths = range(1, N_BUCKETS + 1)
    return max(
        (w for w in widths if (1 - threshold**w) ** (N_BUCKETS // w) <= MAX_MISS_RATE),
        default=1,
    )


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute an LSH key for each band of each sketch.

    Empty buckets are first filled from non-empty ones (densification), as otherwise all small sets would collide.
    """
    densified = registers | np.arange(N_BUCKETS, dtype=np.uint64) << np.uint64(16)
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe in _DENSIFICATION_ORDER.T:
        if not len(rows):
            break
        source_buckets = probe[buckets]
        found = registers[rows, source_buckets] > 0
        densified[rows[found], buckets[found]] = densified[
            rows[found], source_buckets[found]
        ]
        rows, buckets = rows[~found], buckets[~found]
    n_bands = N_BUCKETS // band_width
    keys = np.arange(n_bands, dtype=np.uint64)
    for offset in range(band_width):
        keys = combine_hashes(
            keys, densified[:, offset : n_bands * band_width : band_width]
        )
    return keys.view(np.int64)


def estimate_jaccard(sketches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Jaccard estimates, corrected for random collisions, and the number of buckets used for each."""
    rows = from_blobs(sketches, np.uint16)[0].reshape(len(sketches), -1)
    sizes = rows[:, :2].copy().view(np.uint32).ravel()
    registers = rows[:, 2:]
    is_empty = (registers == 0).astype(np.float32)
    n_both_empty = is_empty @ is_empty.T
    n_matches = (registers[:, None] == registers).sum(
        axis=2, dtype=np.uint16
    ) - n_both_empty
    n_used = np.maximum(N_BUCKETS - n_both_empty, 1)
    return (n_matches - expected_collisions(sizes[:, None], sizes)) / n_used, n_used


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of buckets in which two disjoint sets have equal registers.

    A bucket's minimum is exponentially distributed. The mantissa divides the range between consecutive powers
    of two into equal intervals, and two minima collide if they fall into the same interval.
    """
    left_rate = np.maximum(left_size, 1) / N_BUCKETS
    right_rate = np.maximum(right_size, 1) / N_BUCKETS
    exponent_probs = np.diff(
        np.exp(-(left_rate + right_rate)[..., None] * _INVERSE_POWERS_OF_TWO)
    )
    return (
        N_BUCKETS
        * left_rate
        * right_rate
        / (left_rate + right_rate)
        * (exponent_probs @ _INVERSE_POWERS_OF_TWO[1:])
        / 2**MANTISSA_BITS
    )


def plausible_pairs(threshold: float, sketches: pa.Array) -> np.ndarray:
    """Return pairwise similarity estimates, with 0 for pairs too far below the threshold to be worth verifying."""
    estimates, n_used = estimate_jaccard(sketches)
    margin = (
        _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_used) + 1 / n_used
    )
    return np.where(
        estimates >= threshold - margin, np.maximum(estimates, 1 / N_BUCKETS), 0
    )
