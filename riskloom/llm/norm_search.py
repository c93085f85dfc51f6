"""Exact maximum inner product search (MIPS) over vectors bucketed by norm.

Buckets are scanned in descending norm order. A vector can only beat a query's k-th best score if their cosine
similarity is at least that score / (query norm x maximum norm in the bucket). This *local threshold* selects the
pruning strategy for each query and bucket (Teflioudi, Gemulla and Mykytiuk, "LEMP", 2015):

- above 1, skip this bucket and all remaining ones;
- if high, use coordinate pruning: the query's largest coordinates restrict a match's coordinates to narrow intervals;
- otherwise, use norm pruning: scan only vectors with a large enough norm.

The remaining candidates are verified by computing their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform

from riskloom.llm.batches import hash_partition_id, get_partition_count
from riskloom.llm.vectors import (
    TopK,
    to_padded_matrices,
    select_finite_vectors,
    search_shards,
)

# Tolerance for angles computed from cosines with floating-point rounding error.
_ANGLE_ERROR = 1e-6

# Norm pruning rounds bucket prefixes up to a multiple of this size, so queries can share a matrix multiplication.
_PREFIX_STEP = 64


@dataclass(frozen=True)
class BucketingConfig:
    """Tuning parameters for bucketing and pruning. None of them affects the result.

    A bucket holds at most ``rows`` vectors, each with a norm of at least ``length_ratio`` times the bucket's maximum.
    Coordinate pruning checks ``focus`` coordinates and is used when the local threshold is at least ``switch_cosine``.
    """

    rows: int = 512
    length_ratio: float = 0.9
    focus: int = 4
    switch_cosine: float = 0.9

    def buckets(self, norms: np.ndarray) -> Iterator[slice]:
        """Yield one slice per bucket. ``norms`` must be sorted in descending order."""
        start = 0
        while start < len(norms):
            size = np.count_nonzero(
                norms[start : start + self.rows] >= self.length_ratio * norms[start]
            )
            yield slice(start, start + size)
            start += size


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float | None = None,
    *,
    bucketing: BucketingConfig = BucketingConfig(),
    shard_rows: int = 16_384,
    block_rows: int = 65_536,
) -> DataFrame:
    """Return the exact top ``k`` matches for each query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding`` columns. If ``scale`` is set, each component x is quantized to
    ``floor(scale * x)`` and scores are exact longs; overflow is an error only for scores relevant to the result.
    Otherwise, scores are doubles.

    Ties are broken by the smaller id, and a query never matches its own id. A query with fewer than ``k`` candidates
    returns all of them. Null ids, null vectors and vectors with null or non-finite components are excluded; zero and
    empty vectors are included and score 0. Duplicate ids count once, lower-dimensional vectors are zero-padded, and
    the result is empty if either input is. Other columns are ignored regardless of name. Vectors are hash-partitioned
    by id, so frequent norms or vectors do not cause skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, queries = (
        _quantize(select_finite_vectors(df), scale) for df in (vectors, queries)
    )
    shards = vectors.withColumn(
        "shard",
        hash_partition_id(get_partition_count(vectors.count(), shard_rows), "vec_id"),
    )
    return search_shards(
        shards,
        queries,
        lambda *tables: _search_buckets(*tables, k, bucketing),
        k,
        block_rows,
    )


def _quantize(vectors: DataFrame, scale: float | None) -> DataFrame:
    if scale is None:
        return vectors
    return vectors.withColumn(
        "vector", transform("vector", lambda x: floor(x * float(scale)))
    )


def _search_buckets(
    shard: pa.Table, query_block: pa.Table, k: int, bucketing: BucketingConfig
) -> TopK:
    vectors, queries = to_padded_matrices(shard["vector"], query_block["vector"])
    top_k = TopK(query_block["vec_id"].to_numpy(), queries, k)
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    order = np.argsort(-norms)
    ids = shard["vec_id"].to_numpy()[order]
    vectors = vectors[order]
    norms = norms[order]

    active_rows = np.arange(len(queries))
    for bucket in bucketing.buckets(norms):
        max_norm = norms[bucket.start]
        thresholds, upper_bounds = (
            top_k.thresholds(active_rows, max_norm),
            max_norm * top_k.lengths[active_rows],
        )
        active_rows, thresholds, upper_bounds = (
            values[thresholds <= upper_bounds]
            for values in (active_rows, thresholds, upper_bounds)
        )
        if not len(active_rows):
            break
        # A vector of any norm can meet a non-positive threshold, so it gives no pruning bound.
        min_cosines = np.divide(
            thresholds,
            upper_bounds,
            out=np.zeros(len(active_rows)),
            where=thresholds > 0,
        )
        use_coord_pruning = (min_cosines >= bucketing.switch_cosine) & (min_cosines > 0)
        if use_coord_pruning.any():
            unit_queries = (
                queries[active_rows[use_coord_pruning]]
                / top_k.lengths[active_rows[use_coord_pruning], None]
            )
            unit_vectors = vectors[bucket] / norms[bucket, None]
            query_indices, vector_indices = _find_candidate_pairs(
                unit_queries,
                min_cosines[use_coord_pruning],
                unit_vectors,
                bucketing.focus,
            )
            top_k.verify(
                active_rows[use_coord_pruning][query_indices],
                vector_indices,
                ids[bucket],
                vectors[bucket],
            )

        candidate_counts = np.searchsorted(
            -norms[bucket], -max_norm * min_cosines[~use_coord_pruning], side="right"
        )
        prefix_sizes = -(-candidate_counts // _PREFIX_STEP) * _PREFIX_STEP
        for size in np.unique(prefix_sizes):
            top_k.scan(
                active_rows[~use_coord_pruning][prefix_sizes == size],
                ids[bucket][:size],
                vectors[bucket][:size],
            )
    return top_k


def _find_candidate_pairs(
    queries: np.ndarray, min_cosines: np.ndarray, vectors: np.ndarray, num_coords: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, vector) index pairs that pass pruning on each query's ``num_coords`` largest coordinates.

    Inputs must be unit vectors. The angles two vectors make with any axis differ by at most the angle between them.
    """
    max_angles = np.arccos(np.minimum(min_cosines, 1)) + _ANGLE_ERROR
    is_candidate = np.ones((len(queries), len(vectors)), bool)
    for axes in np.argsort(-np.abs(queries), axis=1)[:, :num_coords].T:
        angles = np.arccos(np.clip(queries[np.arange(len(queries)), axes], -1, 1))
        low = np.cos(np.minimum(angles + max_angles, np.pi))
        high = np.cos(np.maximum(angles - max_angles, 0))
        values = np.clip(vectors.T[axes], -1, 1)
        is_candidate &= (values >= low[:, None]) & (values <= high[:, None])
    return np.nonzero(is_candidate)
