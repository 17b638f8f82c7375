"""Cluster similar sets from candidate buckets without materialising all pairs within a bucket.

1. Generate candidates. Buckets are split into cells of bounded size, and each cell emits only a spanning forest
   of the pairs that pass the similarity estimate.
2. Verify. Each node's best candidate edge and one other are checked against the full sets. This already connects
   nearly every cluster, at linear cost even if a third of all nodes are similar.
3. Resolve the rest. Clusters still connected by a candidate edge or a multi-cell bucket form a group (the
   `family` column), whose nodes are compared exactly, one pair of blocks at a time. Large groups are first
   pruned of nodes that share too few tokens with the group's other clusters.

No match between two nodes in the same bucket is missed, unless the similarity estimate rejects it.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from meterlens.llm.batches import counts_to_offsets, segment_ids, run_offsets
from meterlens.llm.components import (
    symmetrise_edges,
    connected_components,
    with_component,
)
from meterlens.llm.staging import (
    Stage,
    broadcast_if_small,
    skew_aware_join,
    get_shuffle_partitions,
)
from meterlens.scaling.groups import iter_complete_groups

# Returns the pairwise similarity matrix of a cell's values, with 0 for pairs that should not be linked.
SimilarityFn = Callable[[pa.Array], np.ndarray]

CELL_NODES = 64
TILE_NODES = 256
TILE_TOKENS = 2**19

_TOKENS_PER_PRODUCT = 4096


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to its exact decimal value, so that a similarity equal to it is not lost to rounding."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(10_000)


def cluster_by_similarity(
    buckets: DataFrame,
    sketches: DataFrame,
    estimate: SimilarityFn,
    sets_of: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    copies: DataFrame,
    stage: Stage,
) -> DataFrame:
    """Return the `connected_components` of nodes whose sets have a Jaccard similarity of at least `threshold`.

    `buckets` has columns `bucket` and `node`. `sketches` has `node` and the `value` passed to `estimate`.
    `sets_of` maps a DataFrame of nodes to `node` and `value`, an array of distinct 64-bit tokens. `copies`
    holds pairs of nodes that are already known to be linked.
    """
    exact_similarity = partial(jaccard_matrix, threshold)
    bucket_members = _candidate_buckets(buckets, stage)
    candidate_nodes = broadcast_if_small(
        stage(bucket_members.select("node").distinct())
    )
    candidate_edges = stage(
        _spanning_forests_per_cell(
            _split_buckets_into_cells(bucket_members),
            sketches.join(candidate_nodes, "node", "semi"),
            estimate,
        ).distinct()
    )
    sets = stage(sets_of(candidate_nodes))
    verified_edges = _spanning_forests_per_cell(
        _select_candidate_pairs(candidate_edges), sets, exact_similarity
    ).select("node", "other")
    clusters = connected_components(verified_edges, stage)

    large_bucket_edges = bucket_members.filter(col("size") > CELL_NODES).select(
        "node", col("pivot").alias("other")
    )
    group_edges = (
        candidate_edges.select("node", "other").union(large_bucket_edges).distinct()
    )
    group_edges = with_component(
        with_component(group_edges, clusters, "node", "node"),
        clusters,
        "other",
        "other",
    )
    cluster_groups = connected_components(group_edges, stage).toDF("class", "family")
    cluster_groups = cluster_groups.union(
        cluster_groups.select("family", "family").distinct()
    )
    node_sizes = sets.groupBy("node").agg(F.min(size("value")).alias("size"))
    unresolved_nodes = stage(
        with_component(node_sizes, clusters, "node", "class").join(
            cluster_groups, "class"
        )
    )
    large_groups = (
        unresolved_nodes.groupBy("family").count().filter(col("count") > TILE_NODES)
    )
    large_groups = broadcast_if_small(stage(large_groups.select("family")))
    linkable_nodes = _filter_linkable_nodes(
        stage(unresolved_nodes.join(large_groups, "family", "semi")),
        sets,
        threshold,
        stage,
    )
    block_pair_cells = _build_block_pair_cells(
        stage(
            unresolved_nodes.join(large_groups, "family", "anti").unionByName(
                linkable_nodes
            )
        ),
        stage,
    )
    remaining_edges = _spanning_forests_per_cell(
        block_pair_cells, sets, exact_similarity
    ).select("node", "other")
    return connected_components(clusters.union(remaining_edges).union(copies), stage)


def jaccard_matrix(threshold: Fraction, sets: pa.Array) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities, with 0 for pairs below `threshold`.

    This is a `SimilarityFn` once `threshold` is bound. Tokens that occur in only one set are excluded from
    the matrix products.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    tokens = sets.flatten().to_numpy()
    order = tokens.argsort()
    token_counts = np.diff(run_offsets(tokens[order]))
    set_idx = segment_ids(counts_to_offsets(sizes))[order][
        (token_counts > 1).repeat(token_counts)
    ]
    bounds = counts_to_offsets(token_counts[token_counts > 1])
    intersection = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(bounds) - 1, _TOKENS_PER_PRODUCT):
        chunk_bounds = bounds[start : start + _TOKENS_PER_PRODUCT + 1]
        incidence = np.zeros((len(sets), len(chunk_bounds) - 1), np.float32)
        incidence[
            set_idx[chunk_bounds[0] : chunk_bounds[-1]], segment_ids(chunk_bounds)
        ] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return np.where(
        intersection * threshold.denominator >= union * threshold.numerator,
        intersection / np.maximum(union, 1),
        0,
    )


def _candidate_buckets(buckets: DataFrame, stage: Stage) -> DataFrame:
    """Return the members of buckets with more than one node, deduplicating buckets with identical members."""
    bucket_stats = buckets.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("node").alias("pivot"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    distinct_buckets = (
        bucket_stats.filter(col("size") > 1)
        .groupBy("size", "pivot", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return stage(
        skew_aware_join(
            buckets, stage(distinct_buckets.drop("roster")), "bucket", "size"
        )
    )


def _split_buckets_into_cells(bucket_members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into cells. Its smallest node, the likeliest original, is replicated to every cell."""
    salt = pmod(xxhash64("bucket", "node"), ceil(col("size") / CELL_NODES))
    cells = bucket_members.select(
        xxhash64("bucket", salt).alias("cell"),
        explode(array("node", "pivot")).alias("node"),
    )
    return cells.distinct()


def _select_candidate_pairs(candidate_edges: DataFrame) -> DataFrame:
    """Build two-node cells that pair each node with its most similar neighbour and a pseudo-random one.

    Nearest neighbours alone would leave disconnected components, which the pseudo-random edges connect.
    """
    nearest_neighbour = max_by("other", "similarity")
    random_neighbour = min_by("other", xxhash64("node", "other"))
    neighbours = (
        symmetrise_edges(candidate_edges)
        .groupBy("node")
        .agg(array(nearest_neighbour, random_neighbour).alias("partners"))
    )
    pairs = neighbours.select("node", explode("partners").alias("other"))
    pairs = pairs.select(sort_array(array("node", "other")).alias("pair")).distinct()
    return pairs.select(xxhash64("pair").alias("cell"), explode("pair").alias("node"))


def _filter_linkable_nodes(
    nodes: DataFrame, sets: DataFrame, threshold: Fraction, stage: Stage
) -> DataFrame:
    """Keep nodes that share enough tokens with their group's other clusters, combined, to reach `threshold`."""
    tokens = nodes.join(sets, "node").select(
        *nodes.columns, explode("value").alias("token")
    )
    tokens = tokens.withColumn("token", xxhash64("family", "token"))
    cross_cluster_tokens = (
        tokens.groupBy("token")
        .agg((F.min("class") < F.max("class")).alias("is_spread"))
        .filter("is_spread")
    )
    overlap_counts = (
        tokens.join(stage(cross_cluster_tokens.select("token")), "token", "semi")
        .groupBy(*nodes.columns)
        .count()
    )
    has_min_overlap = (
        col("count") * threshold.denominator
        >= col("size").cast("bigint") * threshold.numerator
    )
    return overlap_counts.filter(has_min_overlap).drop("count")


def _build_block_pair_cells(nodes: DataFrame, stage: Stage) -> DataFrame:
    """Build cells that cover every pair of nodes in a group, except pairs within its largest cluster.

    Nodes of the other clusters are hash-partitioned into the first blocks, each of which is paired with every block.
    """

    def count_blocks(load: Column) -> Column:
        return ceil(load).cast("int")

    load = greatest(lit(1 / TILE_NODES), least(col("size") / TILE_TOKENS, lit(1.0)))
    cluster_loads = nodes.groupBy("family", "class").agg(F.sum(load).alias("load"))
    group_stats = cluster_loads.groupBy("family").agg(
        count("*").alias("n_classes"),
        max_by("class", "load").alias("largest"),
        count_blocks(F.max("load")).alias("n_inner"),
        count_blocks(F.sum("load") - F.max("load")).alias("n_outer"),
    )
    in_largest_cluster = col("class") == col("largest")
    node_hash = xxhash64("node")
    block = when(
        in_largest_cluster, col("n_outer") + pmod(node_hash, "n_inner")
    ).otherwise(pmod(node_hash, "n_outer"))
    n_paired_blocks = col("n_outer") + when(in_largest_cluster, 0).otherwise(
        col("n_inner")
    )
    assignments = nodes.join(
        stage(group_stats.filter(col("n_classes") > 1)), "family"
    ).select(
        "family",
        "node",
        block.alias("block"),
        explode(sequence(lit(0), n_paired_blocks - 1)).alias("partner"),
    )
    cell = xxhash64("family", least("block", "partner"), greatest("block", "partner"))
    return assignments.filter(col("block") != col("partner")).select(
        cell.alias("cell"), "node"
    )


def _spanning_forests_per_cell(
    cells: DataFrame, values: DataFrame, similarity_fn: SimilarityFn
) -> DataFrame:
    """Return the edges of a maximum spanning forest of each cell's similarity graph."""

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for complete_cells in iter_complete_groups(batches, ["cell"]):
            edges = []
            for cell in complete_cells:
                nodes = cell["node"].to_numpy()
                parents, similarities = _max_spanning_forest(
                    similarity_fn(cell["value"].combine_chunks())
                )
                edges.append(
                    [
                        column[similarities > 0]
                        for column in (nodes, nodes[parents], similarities)
                    ]
                )
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*edges)],
                ["node", "other", "similarity"],
            )

    # Fix the partition count: comparisons cost far more per byte than adaptive query execution assumes.
    rows = cells.join(values, "node").repartition(
        get_shuffle_partitions(cells.sparkSession), "cell"
    )
    return rows.sortWithinPartitions("cell", "node").mapInArrow(
        compute_edges, "node bigint, other bigint, similarity double"
    )


def _max_spanning_forest(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run Prim's algorithm and return each node's parent and the weight of the edge to it (0 for a root)."""
    parents = np.zeros(len(weights), int)
    edge_weights = np.zeros(len(weights))
    is_unvisited = np.ones(len(weights), bool)
    for _ in range(len(weights) - 1):
        node = np.where(is_unvisited, edge_weights, -1).argmax()
        is_unvisited[node] = False
        is_better = is_unvisited & (weights[node] > edge_weights)
        parents[is_better], edge_weights[is_better] = node, weights[node, is_better]
    return parents, edge_weights
