"""Document fingerprints from spot signatures (Theobald et al., 2008).

Stop words are frequent in prose but rare in menus or adverts. Each stop word is therefore used as an *anchor*
and hashed with the chain of content words that follows it to form a signature. A fingerprint is the set of a
text's signatures, sorted by hash and encoded as eight Base64 characters each.
"""

import base64
import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    md5,
    octet_length,
    regexp_extract_all,
    row_number,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from meterlens.llm.batches import (
    Words,
    to_blobs,
    counts_to_offsets,
    combine_hashes,
    unique_per_segment,
    hash_strings,
    segment_ids,
    sliced_udf,
)
from meterlens.llm.columns import let, text_or_empty
from meterlens.llm.components import with_component
from meterlens.llm.linking import (
    to_exact_fraction,
    jaccard_matrix,
    cluster_by_similarity,
)
from meterlens.llm.staging import skew_aware_join, scratch_tables, staged

# Articles, forms of "to be", and the most common conjunctions and prepositions in English, German, French and Spanish.
ANCHOR_WORDS = (
    *"a an and are as at be by for from in is it of on that the this to was were with".split(),
    *"als auf das dem den der des die ein eine für im ist mit nicht sich und von zu".split(),
    *"au avec dans de du en est et la le les par pas pour que qui sur un une".split(),
    *"al con del el es las los no para por se su una y".split(),
)

_SIGNATURE_BYTES, _SIGNATURE_CHARS = 6, 8


def fingerprint(
    text: Column,
    anchors: Sequence[str] = ANCHOR_WORDS,
    chain_length: int = 2,
    distance: int = 1,
) -> Column:
    """Compute the fingerprint of a text, using chains of `chain_length` content words with a stride of `distance`.

    Case and punctuation around words are ignored. The first word is always an anchor, and if the text has no
    stop words, every word is an anchor. The fingerprint is empty only if the text is null or has no words.
    """
    compute = partial(_compute_fingerprints, list(anchors), chain_length, distance)
    return sliced_udf(compute, "string")(coalesce(text, lit("")))


def fingerprint_similarity(
    left: Column, right: Column, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below `threshold`.

    The intersection is skipped when the set sizes alone rule out a match. Two empty fingerprints have a
    similarity of 1. Returns null if either fingerprint is null.
    """
    sizes = signature_count(left), signature_count(right)
    intersection_size = array_size(
        array_intersect(split_signatures(left), split_signatures(right))
    )

    def jaccard(counts: Column) -> Column:
        similarity = counts.common / (counts.total - counts.common)
        return when(similarity < threshold, 0.0).otherwise(similarity)

    return (
        when(left == right, 1.0)
        .when(try_divide(least(*sizes), greatest(*sizes)) < threshold, 0.0)
        .otherwise(
            let(
                struct(intersection_size.alias("common"), sum(sizes).alias("total")),
                jaccard,
            )
        )
    )


def split_signatures(fingerprints: Column) -> Column:
    return regexp_extract_all(fingerprints, lit(f".{{{_SIGNATURE_CHARS}}}"), 0)


def signature_count(fingerprints: Column) -> Column:
    return (octet_length(fingerprints) / _SIGNATURE_CHARS).cast("bigint")


def length_partition(size: Column, threshold: float) -> Column:
    """Partition sets by size so that any pair with similarity >= `threshold` is in the same or adjacent partitions."""
    return floor(log(greatest(size, lit(1))) / math.log(1.001 / threshold))


def fingerprint_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Cluster documents into connected components, linking pairs with a Jaccard similarity of at least `threshold`.

    The result is exact. Candidate pairs must have compatible length partitions and pass a prefix filter: they
    must share one of their rarest signatures, with each prefix just long enough that no match is missed.

    Returns one row per input row with `doc_id`, `n_signatures` and `class_id` (the smallest id in the cluster). Rows
    with a null or empty text, or a null id, are never matched. Rows with the same id are treated as one document.
    """
    exact_threshold = to_exact_fraction(threshold)
    with scratch_tables(docs.sparkSession, "spot_signatures") as stage:
        node = col("doc_id").cast("bigint").alias("node")
        fingerprints = docs.select(node, fingerprint(text_or_empty()).alias("print"))
        fingerprints = stage(
            fingerprints.withColumns(
                {"size": signature_count(col("print")), "digest": unhex(md5("print"))}
            )
        )
        valid_fingerprints = fingerprints.filter("node IS NOT NULL AND size > 0")
        tokens = transform(
            split_signatures(first("print")), lambda signature: xxhash64(signature)
        )
        canonical_aggs = F.min("node").alias("node"), tokens.alias("value")
        deduplicated = stage(
            valid_fingerprints.groupBy("digest", "size").agg(
                *canonical_aggs, count("*").alias("n_copies")
            )
        )
        canonical_nodes = deduplicated.filter("n_copies > 1").select(
            "digest", "n_copies", col("node").alias("original")
        )
        duplicates = skew_aware_join(
            valid_fingerprints.select("node", "digest"),
            canonical_nodes,
            "digest",
            "n_copies",
        )
        token_sets = deduplicated.select("node", "value")

        postings = deduplicated.select(
            "node",
            "size",
            F.hash("digest").alias("version"),
            explode("value").alias("token"),
        )
        shared_postings = skew_aware_join(
            postings,
            stage(postings.groupBy("token").count().filter("count > 1")),
            "token",
            "count",
        )
        frequency_window = Window.partitionBy("node", "version").orderBy(
            desc("count"), "token"
        )
        # Signatures unique to one document were dropped above. They are the rarest, so ranking by descending
        # frequency still counts them towards the prefix length.
        is_in_prefix = (
            col("rank") * exact_threshold.denominator
            >= col("size") * exact_threshold.numerator
        )
        prefix_postings = shared_postings.withColumn(
            "rank", row_number().over(frequency_window).cast("bigint")
        ).filter(is_in_prefix)
        size_partition = length_partition(col("size"), threshold)
        buckets = explode(
            array(
                xxhash64("token", size_partition), xxhash64("token", size_partition + 1)
            )
        )
        components = cluster_by_similarity(
            buckets=stage(prefix_postings.select(buckets.alias("bucket"), "node")),
            sketches=token_sets,
            estimate=partial(jaccard_matrix, exact_threshold),
            sets_of=lambda nodes: token_sets.join(nodes, "node", "semi"),
            threshold=exact_threshold,
            copies=duplicates.select("node", "original"),
            stage=stage,
        )
        classes = staged(
            with_component(
                fingerprints.select("node", "size"), components, "node", "class_id"
            )
        )
    return classes.selectExpr("node AS doc_id", "size AS n_signatures", "class_id")


def _compute_fingerprints(
    anchors: list[str], chain_length: int, distance: int, texts: pa.Array
) -> pa.Array:
    words = Words.of(texts)
    vocabulary, codes = words.plain_forms()
    word_hashes = hash_strings(vocabulary)[codes]
    text_ids = segment_ids(words.bounds)
    is_stop_word = pc.is_in(vocabulary, pa.array(anchors, pa.string())).to_numpy(
        zero_copy_only=False
    )[codes]
    content_hashes = np.append(word_hashes[~is_stop_word], np.uint64(0))
    content_offsets = counts_to_offsets(~is_stop_word)
    content_bounds = content_offsets[words.bounds]
    is_anchor = is_stop_word | (np.diff(content_bounds) == words.counts)[text_ids]
    is_anchor[words.bounds[:-1][words.counts > 0]] = True

    anchor_idx = np.flatnonzero(is_anchor)
    hashes = word_hashes[anchor_idx]
    chain_idx = content_offsets[anchor_idx + 1] - 1
    content_end = content_bounds[text_ids[anchor_idx] + 1]
    for _ in range(chain_length):
        chain_idx = chain_idx + distance
        hashes = combine_hashes(
            hashes, content_hashes[np.where(chain_idx < content_end, chain_idx, -1)]
        )
    hashes, bounds = unique_per_segment(
        hashes >> np.uint64(64 - 8 * _SIGNATURE_BYTES),
        anchor_idx.searchsorted(words.bounds),
    )
    packed = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, -_SIGNATURE_BYTES:]
    encoded = np.frombuffer(base64.b64encode(packed.tobytes()), np.uint8)
    return to_blobs(encoded, bounds * _SIGNATURE_CHARS).cast(pa.string())
