"""Connected components of an edge list, computed by randomised graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from riskloom.runtime import materialize


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def connected_components(links: DataFrame, task_links: int = 100_000) -> DataFrame:
    """Label each ``node`` in the ``(left, right)`` edge list with a ``component``, identified by one of its nodes.

    Each iteration assigns every node to the cluster of the lowest-hash node among itself and its neighbours, then
    contracts the clusters into the next iteration's nodes. Reseeding the hash each iteration removes a constant
    fraction of the nodes for any graph shape, so even a long chain takes O(log n) iterations. Once at most
    ``task_links`` edges remain between clusters, a single task resolves them in memory.

    A high-degree node contributes one row per task to the aggregations. The joins read materialized tables and are
    not followed by an aggregation on the join key, so adaptive query execution can split skewed partitions.
    """
    assignments = []
    while not assignments or links.count() > task_links:
        assignments.append(materialize(_assign_clusters(links, seed=len(assignments))))
        links = materialize(_contract_edges(links, assignments[-1]))

    labels = links.groupBy().applyInArrow(
        _label_remaining_components, "node long, component long"
    )
    for clusters in reversed(assignments):
        joined = clusters.join(
            labels.withColumnRenamed("node", "cluster"), "cluster", "left"
        )
        labels = materialize(
            joined.select("node", coalesce("component", "cluster").alias("component"))
        )
    return labels


def _assign_clusters(links: DataFrame, seed: int) -> DataFrame:
    left_hash, right_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("left", "right")
    )
    candidates = links.select(
        explode(array("left", "right")).alias("node"),
        when(left_hash <= right_hash, col("left"))
        .otherwise(col("right"))
        .alias("cluster"),
        least(left_hash, right_hash).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        min_by("cluster", "priority").alias("cluster")
    )


def _contract_edges(links: DataFrame, clusters: DataFrame) -> DataFrame:
    edges = links.join(clusters.toDF("left", "a"), "left").join(
        clusters.toDF("right", "b"), "right"
    )
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("left"), greatest("a", "b").alias("right"))
        .distinct()
    )


def _label_remaining_components(links):
    nodes, roots = find_local_roots(links["left"].to_numpy(), links["right"].to_numpy())
    return pa.table({"node": nodes, "component": roots})
