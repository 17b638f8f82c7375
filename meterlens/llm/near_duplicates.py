"""Near-duplicate detection: HyperMinHash LSH generates candidate pairs, which are verified on full shingle sets."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, first, xxhash64

from meterlens.llm import hyperminhash
from meterlens.llm.batches import (
    Words,
    to_struct_array,
    counts_to_offsets,
    unique_per_segment,
    concat_ranges,
    sliced_udf,
    window_hashes,
)
from meterlens.llm.columns import pack_columns, unpack_columns, text_or_empty
from meterlens.llm.components import with_component
from meterlens.llm.linking import to_exact_fraction, cluster_by_similarity
from meterlens.llm.staging import (
    broadcast_if_small,
    skew_aware_join,
    scratch_tables,
    staged,
)
from meterlens.scaling.arrays import to_list_array

_SKETCH_SCHEMA = "n_shingles bigint, digest binary, sketch binary, bands array<bigint>"


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents that are linked, directly or transitively, by a Jaccard similarity of at least `threshold`.

    Each document is represented by its distinct shingles of `shingle_words` words, after ASCII lowercasing. A
    shorter text yields one shingle. LSH banding misses a pair exactly at the threshold about once in a million
    times, and more similar pairs far less often. Pairs below the threshold are never linked.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and
    `kept` (whether `doc_id` equals `component_id`). Null and empty texts are never linked. Neither are rows with
    a null id, which are kept with a null `component_id`. Rows that share an id are treated as one document,
    with the links of all its texts.
    """
    exact_threshold = to_exact_fraction(threshold)
    sketch_udf = sliced_udf(
        partial(
            _compute_sketches, shingle_words, hyperminhash.choose_band_width(threshold)
        ),
        _SKETCH_SCHEMA,
    )
    shingle_udf = sliced_udf(partial(_shingle_lists, shingle_words), "array<bigint>")
    texts = docs.select(
        col("doc_id").cast("bigint").alias("node"), text_or_empty().alias("text")
    )

    def get_shingle_sets(nodes: DataFrame) -> DataFrame:
        return (
            texts.join(nodes, "node", "semi")
            .distinct()
            .select("node", shingle_udf("text").alias("value"))
        )

    with scratch_tables(docs.sparkSession, "near_duplicates") as stage:
        sketches = stage(
            texts.select("node", sketch_udf("text").alias("set")).select(
                "node", "set.*"
            )
        )
        valid_sketches = sketches.filter(
            col("node").isNotNull() & (col("n_shingles") > 0)
        )
        # Deduplicate identical shingle sets so that only one representative of each is clustered.
        representative_aggs = (
            F.min("node").alias("node"),
            first("sketch").alias("value"),
            first("bands").alias("bands"),
        )
        distinct_sketches = stage(
            valid_sketches.groupBy("digest", "n_shingles").agg(
                *representative_aggs, count("*").alias("n_copies")
            )
        )
        originals = distinct_sketches.filter("n_copies > 1").select(
            "digest", "n_copies", col("node").alias("original")
        )
        exact_duplicates = skew_aware_join(
            valid_sketches.select("node", "digest"), originals, "digest", "n_copies"
        )
        # Skip sets so small that a single extra shingle puts the similarity below the threshold.
        is_linkable = (
            col("n_shingles") * exact_threshold.denominator
            >= (col("n_shingles") + 1) * exact_threshold.numerator
        )
        components = cluster_by_similarity(
            buckets=distinct_sketches.filter(is_linkable).select(
                explode("bands").alias("bucket"), "node"
            ),
            sketches=distinct_sketches.select("node", "value"),
            estimate=partial(hyperminhash.plausible_pairs, threshold),
            sets_of=get_shingle_sets,
            threshold=exact_threshold,
            copies=exact_duplicates.select("node", "original"),
            stage=stage,
        )
        clusters = staged(
            with_component(
                sketches.select("node", "n_shingles"),
                components,
                "node",
                "component_id",
            )
        )
    is_representative = col("node").eqNullSafe(col("component_id"))
    return clusters.select(
        col("node").alias("doc_id"),
        "n_shingles",
        "component_id",
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all columns, deduplicated by id and text."""
    duplicate_ids = (
        cluster_near_duplicates(docs, shingle_words, threshold)
        .filter(~col("kept"))
        .select("doc_id")
    )
    rows = docs.select(pack_columns(docs), "doc_id", xxhash64("text").alias("version"))
    return unpack_columns(
        rows.join(broadcast_if_small(duplicate_ids), "doc_id", "anti").dropDuplicates(
            ["doc_id", "version"]
        )
    )


def _shingle_sets(length: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their offsets. Padding gives short texts one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    padded_bounds = counts_to_offsets(words.counts + length)
    padded_hashes = np.zeros(padded_bounds[-1], np.uint64)
    padded_hashes[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
    shingle_counts = np.maximum(words.counts - length + 1, words.counts > 0)
    return unique_per_segment(
        window_hashes(padded_hashes, length)[
            concat_ranges(padded_bounds[:-1], shingle_counts)
        ],
        counts_to_offsets(shingle_counts),
    )


def _shingle_lists(length: int, texts: pa.Array) -> pa.Array:
    hashes, bounds = _shingle_sets(length, texts)
    return pa.ListArray.from_arrays(bounds, hashes.view(np.int64))


def _compute_sketches(length: int, band_width: int, texts: pa.Array) -> pa.Array:
    hashes, bounds = _shingle_sets(length, texts)
    registers = hyperminhash.compute_registers(hashes, bounds)
    sizes = np.diff(bounds)
    return to_struct_array(
        n_shingles=sizes,
        digest=pa.array(
            map(xxhash.xxh3_128_digest, np.split(hashes, bounds[1:-1])), pa.binary()
        ),
        sketch=hyperminhash.serialise_sketches(registers, sizes),
        bands=to_list_array(hyperminhash.band_keys(registers, band_width)),
    )
