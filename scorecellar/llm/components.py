"""Distributed connected components, computed by randomised graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.operators.lookup import Lookup
from scorecellar.runtime import pin_with_metrics, ship_package

LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK, seed: int = 0
) -> Lookup:
    """Map each ``node`` of the edges (bigints ``a``, ``b``) to its ``component``'s representative.

    In each round every node merges into the neighbour with the lowest hash. This removes a constant
    fraction of the nodes regardless of topology, so long chains need no more rounds than stars.
    Once at most ``links_per_task`` edges remain, a single task finishes the computation. Every
    round is checkpointed to shared storage, and high-degree nodes are salted.
    """
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    distinct_edges = edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()
    edges, metrics = pin_with_metrics(distinct_edges, links=F.count("*"))
    if metrics["links"] <= links_per_task:
        ship_package(edges.sparkSession)
        labels = edges.coalesce(1).mapInArrow(
            _label_remaining_components, "node long, component long"
        )
        return Lookup.of(labels, "node")

    def rank_by_hash(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), col_name).alias("rank"),
            F.col(col_name).alias("node"),
        )

    min_endpoint = F.least(rank_by_hash("a"), rank_by_hash("b")).alias("lowest")
    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint
    )
    parents_df = candidates_df.groupBy("node").agg(
        F.min("lowest").node.alias("parent"), F.count("*").alias("n")
    )
    parents = (
        Lookup.of(parents_df, "node").counted_by("n", metrics["links"]).select("parent")
    )

    for endpoint in ("a", "b"):
        joined_df = parents.join(edges.withColumnRenamed(endpoint, "node"), "inner")
        edges = joined_df.drop("node").withColumnRenamed("parent", endpoint)
    parent_components = connected_components(edges, links_per_task, seed + 1)
    joined_df = parent_components.join(parents.table.toDF("child", "node"))
    component = F.coalesce("component", "node").alias("component")
    return Lookup.of(joined_df.select(F.col("child").alias("node"), component), "node")


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list, and the smallest node reachable from each."""
    nodes, node_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[root]


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        labels = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch(list(labels), names=["node", "component"])
