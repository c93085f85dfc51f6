"""Exact top-k search over a lexical index using MaxScore with term-pair upper bounds.

MaxScore (Turtle and Flood, 1995) sorts a query's terms by their maximum score. The low-scoring terms that together
cannot reach the current k-th best score are *optional*: their posting lists are never scanned, only probed for
documents that match the other terms and can still reach the top k.

Summing per-term maxima assumes that one document attains them all. An intersection list records the actual joint
maximum of its two terms, which for most pairs is no higher than that of the higher-scoring term alone. The upper bound
of a set of terms is therefore reduced by the savings of disjoint pairs within it, so more terms become optional and
candidates are pruned earlier. The highest-scoring intersection lists also provide an initial threshold.

Tasks cannot share thresholds, so a large index is searched in waves over a growing number of partitions. The k-th best
score of one wave is a lower bound (*floor*) for the next: tasks prune with it from their first shard and return nothing
below it. The shuffle volume per item then depends on k and the number of waves rather than on the number of tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    desc,
    explode,
    octet_length,
    row_number,
    spark_partition_id,
)

from riskloom.llm.batches import hash_partition_id, get_partition_count
from riskloom.llm.lexical_index import LexicalIndex, Shard, read_shards, extract_terms
from riskloom.operators.ordering import running_totals
from riskloom.runtime import materialize

# Approximate maximum fan-in of a task that merges an item's top documents from other tasks.
_MERGE_WIDTH = 2_048

# Factor by which the number of searched partitions grows from one wave to the next.
_WAVE_GROWTH = 64


def search_items(
    index: LexicalIndex, items_df: DataFrame, k: int, block_bytes: int = 1 << 20
) -> DataFrame:
    """Return the top ``k`` documents with a positive score per ``item_id, text``, as ``item_id, rank, doc_id, score``.

    An item's terms are deduplicated, regardless of text length. Ties are broken by ascending ``doc_id``. Rows that
    share an ``item_id`` form one item with the union of their terms. A null id, a null or empty text, or empty input
    on either side yields no rows. Other columns are ignored regardless of their names.

    The index is never shuffled. Items are broadcast in blocks of up to ``block_bytes`` of terms plus one item.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    terms_df = items_df.select(
        col("item_id").cast("long").alias("item_id"),
        explode(extract_terms("text")).alias("term"),
    )
    queries_df = (
        terms_df.dropna().groupBy("item_id").agg(collect_set("term").alias("terms"))
    )
    query_bytes = octet_length(array_join("terms", " "))
    blocks_df = running_totals(queries_df, [], ["item_id"], {"bytes": query_bytes})
    blocks_df = materialize(
        blocks_df.selectExpr(
            "item_id", "terms", f"cum_bytes div {block_bytes} AS block"
        )
    )
    block_ids = sorted(
        row.block for row in blocks_df.select("block").distinct().collect()
    ) or [0]
    result_dfs = (
        _search_block(index, blocks_df.filter(col("block") == block_id).toArrow(), k)
        for block_id in block_ids
    )
    return reduce(DataFrame.union, result_dfs)


def _search_block(index: LexicalIndex, block: pa.Table, k: int) -> DataFrame:
    terms = block["terms"].combine_chunks()
    encoded = terms.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary())
    term_to_id = {
        term: term_id for term_id, term in enumerate(encoded.dictionary.to_pylist())
    }
    pairs_by_term = defaultdict(list)
    for pair_id, (first, second) in enumerate(index.pairs):
        if first != second and first in term_to_id and second in term_to_id:
            pairs_by_term[term_to_id[first]].append((pair_id, term_to_id[second]))
    item_terms = np.split(
        encoded.indices.to_numpy(), terms.value_lengths().to_numpy().cumsum()
    )
    sc = index.shards.sparkSession.sparkContext
    vocabulary_bc = sc.broadcast(vocabulary)

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_sizes = (
            shard.sizes for shard in read_shards(batches, vocabulary_bc.value)
        )
        doc_freqs = sum(term_sizes, np.zeros(len(vocabulary_bc.value), np.int64))
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    doc_freq_table = (
        index.shards.mapInArrow(count_doc_freqs, "term long, holders long")
        .groupBy("term")
        .sum("holders")
        .toArrow()
    )
    weights = np.zeros(len(vocabulary), np.int64)
    weights[doc_freq_table[0].to_numpy()] = index.scoring.weights(
        doc_freq_table[1].to_numpy(), index.n_docs
    )
    items_bc = sc.broadcast(
        (
            dict(zip(block["item_id"].to_pylist(), item_terms)),
            weights,
            dict(pairs_by_term),
        )
    )

    score_floors = {}
    for stride in _compute_wave_strides(index.shards.rdd.getNumPartitions()):
        wave_df = index.shards.filter(spark_partition_id() % stride == 0)
        kth_best_df = _search_top_documents(
            wave_df, vocabulary_bc, items_bc, score_floors, k
        ).filter(col("rank") == k)
        score_floors = score_floors | dict(
            kth_best_df.select("item_id", "score").collect()
        )
    results_df = materialize(
        _search_top_documents(index.shards, vocabulary_bc, items_bc, score_floors, k)
    )
    vocabulary_bc.unpersist()
    items_bc.unpersist()
    return results_df


def _compute_wave_strides(n_partitions: int) -> list[int]:
    """Return the partition stride for each wave except the last."""
    strides = (_WAVE_GROWTH**power for power in range(n_partitions.bit_length(), 0, -1))
    return [stride for stride in strides if stride < n_partitions]


def _search_top_documents(
    shards_df: DataFrame,
    vocabulary_bc: Broadcast,
    items_bc: Broadcast,
    score_floors: dict[int, int],
    k: int,
) -> DataFrame:
    """Return each item's ranked top ``k`` documents in ``shards_df``, excluding those below its score floor, if any."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_by_item, *lookup_tables = items_bc.value
        searches = [
            ItemSearch(terms, *lookup_tables, k, score_floors.get(item_id))
            for item_id, terms in terms_by_item.items()
        ]
        for shard in read_shards(batches, vocabulary_bc.value):
            for search in searches:
                search.visit(shard)
        if searches:
            yield pa.record_batch(
                {
                    "item_id": np.repeat(
                        list(terms_by_item), [len(search.scores) for search in searches]
                    ),
                    "doc_id": np.concatenate([search.doc_ids for search in searches]),
                    "score": np.concatenate([search.scores for search in searches]),
                }
            )

    results_df = shards_df.mapInArrow(
        search_partition, "item_id long, doc_id long, score long"
    )
    n_merge_partitions = get_partition_count(
        shards_df.rdd.getNumPartitions(), _MERGE_WIDTH
    )
    for partition_keys in (
        ["item_id", hash_partition_id(n_merge_partitions, "doc_id")],
        ["item_id"],
    ):
        rank = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(desc("score"), "doc_id")
        )
        results_df = results_df.select(
            "item_id", rank.alias("rank"), "doc_id", "score"
        ).filter(col("rank") <= k)
    return results_df


def compute_pair_upper_bounds(
    weights: np.ndarray, max_scores: np.ndarray, joint_maxima: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each term pair's score in a single document. Each input has one row per pair.

    For a document with both terms, the score is highest when the higher-weighted term has its maximum impact and the
    other has the remainder of their maximum impact sum. Any other document scores on at most one term.
    """
    dominant_impacts = np.where(
        weights[:, 0] >= weights[:, 1], joint_maxima[:, 0], joint_maxima[:, 1]
    )
    joint_bounds = weights.max(axis=1) * dominant_impacts + weights.min(axis=1) * (
        joint_maxima[:, 2] - dominant_impacts
    )
    return np.maximum(joint_bounds, max_scores.max(axis=1))


def prefix_bounds(
    max_scores: Sequence[int], savings: Iterable[tuple[int, int, int]]
) -> list[int]:
    """Return score upper bounds for the first 0, 1, 2, ... terms, given pair savings ``(earlier, later, saving)``.

    Each term is greedily matched to the earlier term that most increases the savings, replacing that term's old match.
    """
    edges = defaultdict(list)
    matches = list(range(len(max_scores)))
    match_savings = [0] * len(max_scores)
    bounds = [0]
    for earlier, later, saving in savings:
        edges[later].append((earlier, saving))
    for term, max_score in enumerate(max_scores):
        gain, best_match = max(
            (
                (saving - match_savings[earlier], earlier)
                for earlier, saving in edges[term]
            ),
            default=(0, term),
        )
        if gain > 0:
            saving, old_match = match_savings[best_match] + gain, matches[best_match]
            matches[old_match], match_savings[old_match] = old_match, 0
            (
                matches[best_match],
                matches[term],
                match_savings[best_match],
                match_savings[term],
            ) = (term, best_match, saving, saving)
        bounds.append(bounds[-1] + max_score - max(gain, 0))
    return bounds


class ItemSearch:
    """Search state for one item: its top ``k`` documents in the visited shards and the number of candidates evaluated.

    ``terms`` are vocabulary indices into ``weights``. ``pairs_by_term`` maps a term to the ``(pair_id, second_term)``
    of each indexed pair that starts with it. ``score_floor`` is a known lower bound on the k-th best score.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        pairs_by_term: dict[int, list[tuple[int, int]]],
        k: int,
        score_floor: int | None = None,
    ):
        self._terms = terms[weights[terms] > 0]
        self._k = k
        self._floor = score_floor
        self._weights, term_to_pos = weights[self._terms], {
            term: pos for pos, term in enumerate(self._terms.tolist())
        }
        pairs = [
            (pair_id, term_to_pos[a], term_to_pos[b])
            for a in term_to_pos
            for pair_id, b in pairs_by_term.get(a, ())
            if b in term_to_pos
        ]
        pairs = np.array(pairs, np.int64).reshape(-1, 3)
        self._pairs = pairs[:, 0]
        self._members = pairs[:, 1:]
        self.doc_ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0, np.int64)
        self.n_candidates = 0

    def visit(self, shard: Shard) -> None:
        """Search a shard and merge its matches into the current top ``k``."""
        max_scores = self._weights * shard.maxima[self._terms]
        pair_bounds = compute_pair_upper_bounds(
            self._weights[self._members],
            max_scores[self._members],
            shard.joint_maxima[self._pairs],
        )
        order = np.argsort(max_scores)
        savings = max_scores[self._members].sum(axis=1) - pair_bounds
        pair_ranks = np.sort(np.argsort(order)[self._members], axis=1)
        bounds = prefix_bounds(
            max_scores[order].tolist(),
            np.column_stack([pair_ranks, savings])[savings > 0].tolist(),
        )

        # The threshold is inclusive: a document tied with the k-th score may still win the tie-break on its id.
        threshold = (
            self.scores[-1]
            if len(self.scores) == self._k
            else self._floor or self._first_threshold(shard, pair_bounds)
        )
        n_optional = bisect_left(bounds, threshold) - 1
        scores = np.zeros(len(shard.doc_ids), np.int64)
        for term in order[n_optional:]:
            docs, impacts = shard.postings(self._terms[term])
            scores[docs] += self._weights[term] * impacts
        candidates = np.flatnonzero(scores).astype(np.uint16)
        self.n_candidates += len(candidates)
        for term_rank in reversed(range(np.count_nonzero(max_scores == 0), n_optional)):
            candidates = candidates[
                scores[candidates] >= threshold - bounds[term_rank + 1]
            ]
            if not len(candidates):
                return
            scores[candidates] += self._probe(shard, order[term_rank], candidates)

        candidates = candidates[scores[candidates] >= threshold]
        doc_ids = np.append(self.doc_ids, shard.doc_ids[candidates])
        scores = np.append(self.scores, scores[candidates])
        top_k = np.lexsort((doc_ids, -scores))[: self._k]
        self.doc_ids, self.scores = doc_ids[top_k], scores[top_k]

    def _probe(
        self, shard: Shard, term: int, candidates: np.ndarray
    ) -> np.ndarray | int:
        """Return the score that one of the item's terms contributes to each candidate document."""
        docs, impacts = shard.postings(self._terms[term])
        if not len(docs):
            return 0
        positions = docs[:-1].searchsorted(candidates)
        return (
            self._weights[term] * impacts[positions] * (docs[positions] == candidates)
        )

    def _first_threshold(self, shard: Shard, pair_bounds: np.ndarray) -> int:
        """Return a safe initial threshold: the k-th best score of seed documents from the top intersection lists."""
        seed_lists = [np.zeros(0, np.uint16)]
        remaining = 4 * self._k
        for pair_id in self._pairs[np.argsort(-pair_bounds)]:
            seed_lists.append(shard.intersection(pair_id)[:remaining])
            if not (remaining := remaining - len(seed_lists[-1])):
                break
        seeds = np.unique(np.concatenate(seed_lists))
        if len(seeds) < self._k:
            return 1
        return max(
            np.sort(
                sum(self._probe(shard, term, seeds) for term in range(len(self._terms)))
            )[-self._k],
            1,
        )
