"""Partition the suffixes of a corpus into task-sized groups by variable-length prefix."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterlens.llm.batches import (
    Words,
    combine_hashes,
    hash_strings,
    isin_sorted,
    slice_by_size,
)
from meterlens.llm.staging import Stage, get_shuffle_partitions

MAX_GROUPS = 2**20

_SAMPLED_WORDS_PER_GROUP = 2**16
_MIN_SAMPLES = 8
_PREFIXES_PER_GROUP = 8


@dataclass(frozen=True)
class PrefixGroups:
    """Partitioner that hashes each suffix by its shortest prefix that is not a hot key, up to `depth` words long.

    Suffixes with the same first `depth` words therefore share a group. `crowded` holds the sorted hashes of the
    hot prefixes, at most `8 * MAX_GROUPS` per prefix length.
    """

    crowded: np.ndarray
    n_groups: int
    depth: int

    def route(
        self, word_hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group id and whether its prefix is still a hot key at the maximum depth."""
        prefixes = word_hashes[starts]
        hot_idx = np.flatnonzero(isin_sorted(prefixes, self.crowded))
        for length in range(1, self.depth):
            prefixes[hot_idx] = combine_hashes(
                prefixes[hot_idx], word_hashes[starts[hot_idx] + length]
            )
            hot_idx = hot_idx[isin_sorted(prefixes[hot_idx], self.crowded)]
        is_hot = np.zeros(len(starts), bool)
        is_hot[hot_idx] = True
        return (prefixes % np.uint64(self.n_groups)).astype(
            np.min_scalar_type(self.n_groups)
        ), is_hot


def plan_prefix_groups(
    texts: DataFrame, depth: int, group_size: int, stage: Stage
) -> PrefixGroups:
    """Plan groups of about `group_size` suffixes, extending each prefix until it covers at most an eighth of a group.

    As in range partitioning, prefix frequencies are estimated from a sample, here evenly spaced suffixes of all
    of `texts.text`. The sample affects only load balancing, not results.
    """
    stride = depth * group_size // _SAMPLED_WORDS_PER_GROUP | 1

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["text"]):
                words = Words.of(batch["text"][row_slice])
                starts = words.window_starts(depth)[::stride]
                prefixes = [hash_strings(words.values.take(starts))]
                for length in range(1, depth):
                    prefixes.append(
                        combine_hashes(
                            prefixes[-1],
                            hash_strings(words.values.take(starts + length)),
                        )
                    )
                yield pa.record_batch(
                    {"prefix": np.concatenate(prefixes).view(np.int64)}
                )

    prefix_counts = stage(
        texts.select("text")
        .mapInArrow(sample_prefixes, "prefix bigint")
        .groupBy("prefix")
        .count()
    )
    n_samples = (prefix_counts.agg(F.sum("count")).first()[0] or 0) // depth
    required_groups = math.ceil(n_samples * stride / group_size)
    n_groups = min(
        max(required_groups, get_shuffle_partitions(texts.sparkSession)), MAX_GROUPS
    )
    hot_threshold = max(n_samples / n_groups / _PREFIXES_PER_GROUP, _MIN_SAMPLES)
    hot_prefixes = (
        prefix_counts.filter(col("count") > hot_threshold)
        .select("prefix")
        .toArrow()["prefix"]
        .to_numpy()
    )
    return PrefixGroups(np.sort(hot_prefixes.view(np.uint64)), n_groups, depth)
