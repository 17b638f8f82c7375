"""Vectorised word splitting and hashing for batches of texts, for use inside Spark tasks."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 * 2**20

_PUNCTUATION = string.punctuation + "¡«»¿–—‘’‚“”„…"


class Words(NamedTuple):
    """The words of a batch of texts in one flat array. Text `i` spans `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        return cls(
            tokens.filter(is_word),
            counts_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

    def plain_forms(self) -> tuple[pa.Array, np.ndarray]:
        """Return the vocabulary, lowercased and stripped of surrounding punctuation, and each word's index into it."""
        encoded = self.values.dictionary_encode()
        trimmed = pc.utf8_trim(encoded.dictionary, _PUNCTUATION)
        return (
            pc.utf8_lower(
                pc.if_else(pc.equal(trimmed, ""), encoded.dictionary, trimmed)
            ),
            encoded.indices.to_numpy(),
        )


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to non-null texts or lists in slices of a few megabytes."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_size(batch):
                yield func(batch[batch_slice])

    return arrow_udf(apply_to_slices, return_type)


def slice_by_size(values: pa.Array, target_size: int = SLICE_BYTES) -> list[slice]:
    """Split texts or lists into slices of about `target_size` bytes or elements. A single value is never split."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = run_offsets(counts_to_offsets(sizes.to_numpy())[:-1] // target_size)
    return [slice(start, end) for start, end in pairwise(offsets.tolist())]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.arange(len(offsets) - 1).repeat(np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(counts)


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment. Return the remaining values and their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], counts_to_offsets(is_first[:-1])[offsets]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into an order-sensitive 64-bit hash. The odd multipliers come from SplitMix64."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete sliding window of `length` values."""
    span = 1
    while span < length:
        step = min(span, length - span)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of numbers into one binary value, which Spark transfers much faster than an array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack blobs into values and offsets, the inverse of `to_blobs`. Strings are read as their UTF-8 bytes."""
    blobs = (
        blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
    ).cast(pa.binary())
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(blobs) + 1, 4 * blobs.offset).astype(
        np.int64
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
