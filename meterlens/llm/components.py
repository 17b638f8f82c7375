"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from meterlens.llm.staging import Stage

MAX_TASK_EDGES = 1_000_000


def connected_components(
    edges_df: DataFrame, stage: Stage, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Given a two-column edge list, label each `node` with its smallest reachable node as `component`.

    The smallest node of each component is omitted. Large-star and small-star steps (Kiveris et al., 2014)
    contract the graph into stars. They use only partial min aggregations and joins, so node degree is not
    limited. Once the edge count is at most `max_task_edges`, the rest is computed in a single task.
    """
    edges_df = stage(_canonicalise_edges(edges_df.toDF("node", "other")))
    while (n_edges := edges_df.count()) > max_task_edges:
        contracted_df = stage(_small_star(stage(_large_star(edges_df, stage)), stage))
        if (
            contracted_df.count() == n_edges
            and contracted_df.exceptAll(edges_df).isEmpty()
        ):
            return edges_df.toDF("node", "component")
        edges_df = contracted_df
    return stage(
        edges_df.coalesce(1).mapInArrow(
            _resolve_components_locally, "node bigint, component bigint"
        )
    )


def symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    """Add the reverse of each (`node`, `other`) edge."""
    return edges_df.unionByName(
        edges_df.withColumns({"node": col("other"), "other": col("node")})
    )


def with_component(
    df: DataFrame, components_df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set `output_col` to the component ID of `node_col`, defaulting to the node's own ID."""
    joined_df = df.join(components_df.toDF(node_col, "_component"), node_col, "left")
    return joined_df.withColumn(output_col, coalesce("_component", node_col)).drop(
        "_component"
    )


def _canonicalise_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges_df.filter(col("node") != col("other")).select(*endpoints).distinct()


def _large_star(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = stage(edges_df.groupBy("node").agg(F.min("other")))
    return _canonicalise_edges(
        with_component(edges_df, min_neighbour_df, "other", "other")
    )


def _small_star(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = stage(
        edges_df.groupBy("node").agg(F.min("other").alias("lowest"))
    )
    relinked_df = edges_df.join(min_neighbour_df, "node").select("other", "lowest")
    return _canonicalise_edges(
        relinked_df.union(min_neighbour_df).toDF("node", "other")
    )


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[roots][is_non_root]}
    )
