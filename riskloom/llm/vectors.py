"""Shared vector search utilities: input filtering, batched search over stored shards, and running top-k lists."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    forall,
    lit,
    row_number,
    size,
)

from riskloom.llm.batches import (
    hash_partition_id,
    lengths_to_offsets,
    get_partition_count,
)
from riskloom.runtime import checkpoint, materialize

# Error tolerance for matrix products and norms, relative to |query| x |vector|; closer scores are computed exactly.
TOLERANCE = 1e-9

# Approximate size limit for a broadcast block of queries, regardless of vector dimension.
BLOCK_BYTES = 32 << 20

_PAIR_BATCH_SIZE = 1 << 13
_QUERY_BATCH_SIZE = 2048


def select_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``(vec_id, vector)`` rows, with vectors cast to double precision.

    Drops null ids, null vectors and vectors with a null or non-finite element. Deduplicates by id, keeping the
    lexicographically greatest vector.
    """
    vectors = df.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        vectors.filter(col("vec_id").isNotNull() & is_finite)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def to_padded_matrices(*columns: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    """Convert vector columns to matrices of equal width, zero-padding shorter vectors."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(length.max(initial=1) for length in lengths)
    matrices = []
    for column, length in zip(columns, lengths):
        values = pc.list_flatten(column).to_numpy()
        matrices.append(np.zeros((len(length), width), values.dtype))
        matrices[-1][np.arange(width) < length[:, None]] = values
    return matrices


def search_shards(
    shards: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], TopK],
    k: int,
    block_rows: int,
) -> DataFrame:
    """Run every query against every ``shard`` and return the top ``k`` matches per query.

    Each shard is serialised once into a single checkpointed row. Queries are broadcast in blocks of about
    ``block_rows`` or ``BLOCK_BYTES``, whichever is smaller, so only the top matches are shuffled after that.
    """
    queries, sc = materialize(queries), queries.sparkSession.sparkContext
    n_queries, n_bytes = queries.agg(
        count("*"), F.sum(8 * size("vector").cast("long") + 16)
    ).first()
    block_count = max(
        get_partition_count(n_queries, block_rows),
        get_partition_count(n_bytes, BLOCK_BYTES),
    )
    score_type = queries.schema["vector"].dataType.elementType.simpleString()

    def serialize_shard(shard):
        with pa.ipc.new_stream(sink := pa.BufferOutputStream(), shard.schema) as stream:
            stream.write_table(shard)
        return pa.table({"packed": [sink.getvalue().to_pybytes()]})

    shard_count = (shards.agg(F.max("shard")).first()[0] or 0) + 1
    packed_shards = checkpoint(
        shards.repartition(shard_count, "shard")
        .groupBy("shard")
        .applyInArrow(serialize_shard, "packed binary")
    )

    def search_block(block_id: int) -> DataFrame:
        block = sc.broadcast(
            queries.filter(
                hash_partition_id(block_count, "vec_id") == block_id
            ).toArrow()
        )

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packed in (
                cell.as_py() for batch in batches for cell in batch["packed"]
            ):
                shard = pa.ipc.open_stream(packed).read_all()
                for start in range(0, block.value.num_rows, _QUERY_BATCH_SIZE):
                    yield from search(
                        shard, block.value.slice(start, _QUERY_BATCH_SIZE)
                    ).table().to_batches()

        matches = packed_shards.mapInArrow(
            search_partition, f"query_id long, vec_id long, score {score_type}"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        top_k = materialize(
            matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                col("rank") <= k
            )
        )
        block.unpersist()
        return top_k

    return reduce(DataFrame.union, map(search_block, range(block_count)))


class TopK:
    """Tracks the ``k`` largest inner products for each query in a batch; ties go to the smaller id.

    Retained scores are summed from left to right in the vectors' dtype, so identical vectors get identical scores
    regardless of where they are stored. A query never matches its own id.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries = query_ids, queries
        self._real = queries.astype(float)
        self.lengths = np.linalg.norm(self._real, axis=1)
        self._vacant = -np.inf if queries.dtype.kind == "f" else -np.iinfo(np.int64).max
        self._scores = np.full((len(queries), k), self._vacant, queries.dtype)
        self._ids = np.zeros((len(queries), k), np.int64)

    def thresholds(self, query_rows: np.ndarray, max_norm: float) -> np.ndarray:
        """Return each query's minimum candidate score, allowing for rounding error at norms up to ``max_norm``."""
        kth_score = self._scores[query_rows, -1]
        return np.where(
            kth_score == self._vacant,
            -np.inf,
            kth_score - TOLERANCE * max_norm * self.lengths[query_rows],
        )

    def scan(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Screen all vectors against the given queries with a matrix product, then rescore the candidates exactly."""
        float_vectors = vectors.astype(float)
        k = self._scores.shape[1]
        max_norm = np.linalg.norm(float_vectors, axis=1).max(initial=0)
        approx_scores = self._real[query_rows] @ float_vectors.T
        thresholds = self.thresholds(query_rows, max_norm)
        unfilled = np.flatnonzero(np.isneginf(thresholds))
        if len(ids) > k:
            # Keep k + 1 candidates, since one may be the query's own vector.
            thresholds[unfilled] = np.partition(
                approx_scores[unfilled], -k - 1, axis=1
            )[:, -k - 1]
            thresholds[unfilled] -= (
                TOLERANCE * max_norm * self.lengths[query_rows[unfilled]]
            )
        query_idx, vector_idx = np.nonzero(approx_scores >= thresholds[:, None])
        self.verify(query_rows[query_idx], vector_idx, ids, vectors)

    def verify(
        self,
        query_rows: np.ndarray,
        vector_rows: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Score ``vectors[vector_rows[i]]`` exactly against query ``query_rows[i]`` and update the top k."""
        not_self = self.query_ids[query_rows] != ids[vector_rows]
        query_rows = query_rows[not_self]
        vector_rows = vector_rows[not_self]
        for i in range(0, len(query_rows), _PAIR_BATCH_SIZE):
            query_idx = query_rows[i : i + _PAIR_BATCH_SIZE]
            vector_idx = vector_rows[i : i + _PAIR_BATCH_SIZE]
            if (
                vectors.dtype.kind == "i"
                and np.abs(
                    (self._real[query_idx] * vectors[vector_idx]).sum(axis=1)
                ).max()
                >= 2**63
            ):
                raise OverflowError(
                    "an inner product does not fit a long at this scale"
                )
            self._merge(
                query_idx,
                ids[vector_idx],
                np.cumsum(self.queries[query_idx] * vectors[vector_idx], axis=1)[:, -1],
            )

    def _merge(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self._scores.shape[1]
        unique_rows, candidate_counts = np.unique(query_rows, return_counts=True)
        ids = np.concatenate([self._ids[unique_rows].ravel(), ids])
        scores = np.concatenate([self._scores[unique_rows].ravel(), scores])
        order = np.lexsort(
            (ids, -scores, np.concatenate([np.repeat(unique_rows, k), query_rows]))
        )
        top_indices = order[
            lengths_to_offsets(candidate_counts + k)[:-1, None] + np.arange(k)
        ]
        self._ids[unique_rows], self._scores[unique_rows] = (
            ids[top_indices],
            scores[top_indices],
        )

    def table(self) -> pa.Table:
        rows, ranks = np.nonzero(self._scores != self._vacant)
        return pa.table(
            {
                "query_id": self.query_ids[rows],
                "vec_id": self._ids[rows, ranks],
                "score": self._scores[rows, ranks],
            }
        )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact ``(query_id, vec_id)`` pairs that were retrieved, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1.0).alias("hit"))
    hit_rate = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0.0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate
