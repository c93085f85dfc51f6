"""Approximate maximum inner product search, with one vantage-point tree per shard.

The inner product is not a metric, so each shard maps its vectors onto the unit sphere: they are divided by the
maximum norm and augmented with one component that brings their norm to 1. Queries are normalised and get a zero in
that component. The nearest point on the sphere then has the largest inner product, and the triangle inequality holds.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.batches import (
    hash_partition_id,
    lengths_to_offsets,
    get_partition_count,
)
from riskloom.llm.vectors import (
    TopK,
    to_padded_matrices,
    select_finite_vectors,
    search_shards,
)
from riskloom.runtime import materialize

# One row per tree node. The children of node n are 2n + 1 and 2n + 2, and all leaves have the same depth. A node's
# points lie between `near` and `far` from its parent's vantage point, whose added component is not stored because
# it is zero in every query. Only leaves hold vectors.
_NODE_SCHEMA = (
    "shard long, node long, longest double, near double, far double, vantage array<double>, "
    "vec_ids array<long>, vectors array<array<double>>"
)

# Distance tolerance: square roots amplify floating-point error near zero.
_DISTANCE_ERROR = 1e-6


def build_index(
    vectors: DataFrame, *, shard_rows: int = 16_384, leaf_rows: int = 128
) -> DataFrame:
    """Build trees over all ``(vec_id, embedding)`` rows and return a node table that can be persisted and reused.

    Shards are hash-partitioned by id and nodes are split by rank, so duplicate vectors skew neither.
    """
    if leaf_rows < 2:
        raise ValueError("a leaf must have room for two vectors")
    valid_vectors = _filter_nonzero_vectors(vectors)
    schema = StructType.fromDDL(_NODE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    shards = valid_vectors.withColumn(
        "shard",
        hash_partition_id(
            get_partition_count(valid_vectors.count(), shard_rows), "vec_id"
        ),
    )
    return shards.groupBy("shard").applyInArrow(
        lambda shard: pa.Table.from_pylist(_build_tree(shard, leaf_rows), arrow_schema),
        schema,
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    *,
    block_rows: int = 65_536,
) -> DataFrame:
    """Search a stored ``build_index`` table and return each query's top ``k`` as ``(query_id, rank, vec_id, score)``.

    A subtree is pruned if ``relaxation`` times its triangle-inequality lower bound exceeds the distance to the
    query's k-th best match. At 1 the search is exact; above 1, no missed vector is more than ``relaxation`` times
    closer than the k-th result. Recall stays high up to 2 for vectors of equal norm, but only up to about 1.25 when
    norms vary widely.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    return search_shards(
        index,
        _filter_nonzero_vectors(queries),
        partial(_search_tree, k, relaxation),
        k,
        block_rows,
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, relaxation: float = 1.0
) -> DataFrame:
    """Index ``vectors`` and search them; both tables have ``vec_id`` and ``embedding``.

    ``score`` is the double-precision inner product of the original vectors. Ties go to the smaller id, a query never
    matches its own id, and a query with fewer than ``k`` candidates returns all of them. Null ids are excluded, as
    are vectors that are null, empty, zero or contain a null or non-finite element. Rows are deduplicated by id,
    shorter vectors are zero-padded, and the result is empty if either input is. Other columns are ignored regardless
    of their names.
    """
    return search_index(materialize(build_index(vectors)), queries, k, relaxation)


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return select_finite_vectors(df.where(exists("embedding", lambda x: x != 0)))


def _chord_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _build_tree(shard: pa.Table, leaf_rows: int) -> list[dict]:
    shard = shard.sort_by("vec_id")
    ids, (vectors,) = shard["vec_id"].to_numpy(), to_padded_matrices(shard["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    max_norm = norms.max()
    points = np.column_stack([vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)])

    n_internal_nodes = (
        2 ** (get_partition_count(len(ids), leaf_rows) - 1).bit_length() - 1
    )
    queue = [(np.arange(len(ids)), np.zeros(1))]
    nodes = []
    for node_id, (members, distances) in enumerate(queue):
        node = {
            "shard": shard["shard"][0].as_py(),
            "node": node_id,
            "longest": max_norm,
        }
        node |= {
            "near": distances[0],
            "far": distances[-1],
            "vantage": [],
            "vec_ids": [],
            "vectors": [],
        }
        if node_id < n_internal_nodes:
            # Pick the point farthest from the parent's vantage point: distances vary most from the boundary.
            vantage = points[members[-1]]
            distances = _chord_distances(points[members] @ vantage)
            halves = np.array_split(np.argsort(distances, kind="stable"), 2)
            queue.extend((members[half], distances[half]) for half in halves)
            nodes.append(node | {"vantage": vantage[:-1]})
        else:
            nodes.append(
                node | {"vec_ids": ids[members], "vectors": list(vectors[members])}
            )
    return nodes


def _search_tree(k: int, relaxation: float, tree: pa.Table, block: pa.Table) -> TopK:
    """Traverse one tree for a block of queries, visiting each subtree only with the queries that cannot prune it."""
    tree = tree.sort_by("node")
    vantages, vectors, queries = to_padded_matrices(
        tree["vantage"], pc.list_flatten(tree["vectors"]), block["vector"]
    )
    ids = pc.list_flatten(tree["vec_ids"]).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(tree["vec_ids"]))
    near = tree["near"].to_numpy()
    far = tree["far"].to_numpy()
    max_norm = tree["longest"][0].as_py()
    n_internal_nodes = tree.num_rows // 2
    top_k = TopK(block["vec_id"].to_numpy(), queries, k)
    unit_queries = queries / top_k.lengths[:, None]

    def scan_leaf(leaf: int, query_rows: np.ndarray) -> None:
        members = slice(offsets[leaf], offsets[leaf + 1])
        top_k.scan(query_rows, ids[members], vectors[members])

    # First scan the leaf that each query would be stored in, to get an initial pruning radius.
    seed_nodes = np.zeros(len(queries), int)
    while seed_nodes[0] < n_internal_nodes:
        seed_nodes = (
            2 * seed_nodes
            + 1
            + (
                _chord_distances((unit_queries * vantages[seed_nodes]).sum(axis=1))
                > far[2 * seed_nodes + 1]
            )
        )
    for leaf in np.unique(seed_nodes):
        scan_leaf(leaf, np.flatnonzero(seed_nodes == leaf))

    stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
    while stack:
        node, query_rows, lower_bounds = stack.pop()
        radius = _chord_distances(
            top_k.thresholds(query_rows, max_norm)
            / (max_norm * top_k.lengths[query_rows])
        )
        within_radius = relaxation * (lower_bounds - _DISTANCE_ERROR) <= radius
        query_rows, lower_bounds = (
            query_rows[within_radius],
            lower_bounds[within_radius],
        )
        if node >= n_internal_nodes:
            scan_leaf(node, query_rows[seed_nodes[query_rows] != node])
        elif len(query_rows):
            distance = _chord_distances(unit_queries[query_rows] @ vantages[node])
            for child in (2 * node + 2, 2 * node + 1):
                child_bounds = np.maximum(near[child] - distance, distance - far[child])
                stack.append(
                    (child, query_rows, np.maximum(lower_bounds, child_bounds))
                )
    return top_k
