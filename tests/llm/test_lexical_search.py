"""Test on synthetic text that pruned search matches brute force and pair bounds prune more than per-term bounds."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from riskloom.llm import lexical_search
from riskloom.llm.lexical_index import (
    TERM_PATTERN,
    build_lexical_index,
    find_frequent_pairs,
    read_shards,
)
from riskloom.llm.lexical_search import (
    ItemSearch,
    compute_pair_upper_bounds,
    prefix_bounds,
    search_items,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, VOCABULARY, documents

ITEM_SCHEMA = "item_id long, text string"


def make_skewed_text(seed, n_words):
    weights = [1 / rank**1.2 for rank in range(1, len(VOCABULARY) + 1)]
    return " ".join(random.Random(seed).choices(VOCABULARY, weights, k=n_words))


def extract_terms(text):
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def brute_force_search(docs, items, k):
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if doc_id is not None and extract_terms(text)
    ]
    n_terms = sum(tf.total() for _, tf in doc_terms)
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)

    def score_term(tf, term):
        idf = math.floor(
            1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (
            10**9
            * tf[term]
            // (
                1000 * tf[term]
                + 20 * (50 + 50 * tf.total() * len(doc_terms) // n_terms)
            )
        )

    expected = []
    for item_id in {item_id for item_id, _ in items} - {None}:
        terms = {
            term
            for row_item_id, text in items
            if row_item_id == item_id
            for term in extract_terms(text)
        }
        ranked = sorted(
            (-sum(score_term(tf, term) for term in terms & tf.keys()), doc_id)
            for doc_id, tf in doc_terms
        )[:k]
        expected += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, 1)
            if neg_score
        ]
    return sorted(expected)


@pytest.mark.parametrize(
    "k, with_pairs, block_bytes",
    [(3, True, 1500), (50, True, 1 << 20), (1, False, 1 << 20)],
)
def test_search_matches_brute_force(spark, k, with_pairs, block_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "_MERGE_WIDTH", 1)
    texts = [make_skewed_text(seed % 330, 3 + seed % 30) for seed in range(400)] + [
        "Tied_UP, ba"
    ] * 200
    texts += [*EDGE_CASE_TEXTS, "?!", make_skewed_text(1, 100_000) + " needle"]
    random.Random(0).shuffle(texts)
    docs = [(doc_id * 37 % 1009, text) for doc_id, text in enumerate(texts)]
    docs += [(None, "needle"), (5000, "twice ba"), (5000, "twice ba"), (5000, "twice")]
    query_texts = [make_skewed_text(-seed, seed) for seed in range(1, 25)] + [
        *EDGE_CASE_TEXTS,
        "tied up",
        "NEEDLE twice",
        "unheard",
    ]
    items = [
        *enumerate([*query_texts, " ".join(VOCABULARY), "éva zwölf"]),
        (None, "ba"),
        (0, "needle"),
        (0, "needle"),
    ]

    conflicting_columns = {
        name: lit("x")
        for name in ("terms", "term", "score", "rank", "block", "pair", "gap")
    }
    queries_df = spark.createDataFrame(items, ITEM_SCHEMA).withColumns(
        conflicting_columns
    )
    corpus_df = (
        spark.createDataFrame(docs, DOCUMENT_SCHEMA)
        .withColumns(conflicting_columns)
        .coalesce(3)
    )
    index = build_lexical_index(
        corpus_df,
        find_frequent_pairs(queries_df) if with_pairs else (),
        shard_bytes=3000,
    )
    assert sorted(
        map(tuple, search_items(index, queries_df, k, block_bytes).collect())
    ) == brute_force_search(docs, items, k)


@pytest.mark.parametrize("k", [2, 40])
def test_score_thresholds_from_earlier_waves_preserve_top_k_and_ties(
    spark, k, monkeypatch
):
    monkeypatch.setattr(lexical_search, "_WAVE_GROWTH", 3)
    texts = [
        make_skewed_text(seed, 3 + seed % 30) if seed % 3 else "tied up"
        for seed in range(500)
    ] + ["needle"]
    # Use descending IDs so that the tie-break winners are in partitions that only the last wave searches.
    docs = [(-position, text) for position, text in enumerate(texts)]
    items = list(
        enumerate(
            [
                *(make_skewed_text(-seed, seed) for seed in range(1, 15)),
                "tied",
                "needle",
                "unheard",
            ]
        )
    )
    corpus_df = spark.createDataFrame(
        spark.sparkContext.parallelize(docs, 12), DOCUMENT_SCHEMA
    )
    queries_df = spark.createDataFrame(items, ITEM_SCHEMA)
    index = build_lexical_index(
        corpus_df, find_frequent_pairs(queries_df), shard_bytes=1000
    )
    assert lexical_search._compute_wave_strides(
        index.shards.rdd.getNumPartitions()
    ) == [9, 3]
    assert sorted(
        map(tuple, search_items(index, queries_df, k).collect())
    ) == brute_force_search(docs, items, k)


def test_score_threshold_reduces_task_candidates_and_results(spark):
    texts = [make_skewed_text(seed, 12) for seed in range(6000)]
    terms = VOCABULARY[10:300:12]
    index = build_lexical_index(documents(spark, texts), shard_bytes=5_000)
    shards = list(
        read_shards(
            index.shards.toArrow().to_batches(), pa.array(terms, pa.large_binary())
        )
    )
    weights = index.scoring.weights(sum(shard.sizes for shard in shards), index.n_docs)

    def search_each_shard(shards, threshold):
        tasks = [
            ItemSearch(np.arange(len(terms)), weights, {}, 5, threshold) for _ in shards
        ]
        for task, shard in zip(tasks, shards):
            task.visit(shard)
        return sorted(score for task in tasks for score in task.scores), sum(
            task.n_candidates for task in tasks
        )

    threshold = search_each_shard(shards[::8], None)[0][-5]
    (baseline_scores, n_baseline_candidates), (scores, n_candidates) = (
        search_each_shard(shards, None),
        search_each_shard(shards, threshold),
    )
    assert scores[-5:] == baseline_scores[-5:]
    assert (
        len(scores) < len(baseline_scores) / 2 and n_candidates < n_baseline_candidates
    )


@pytest.mark.parametrize(
    "texts, asked", [([], ["one"]), ([None, "", "..."], ["one two"]), (["one"], [])]
)
def test_empty_index_or_queries_return_no_rows(spark, texts, asked):
    queries_df = spark.createDataFrame(list(enumerate(asked)), ITEM_SCHEMA)
    result_df = search_items(
        build_lexical_index(documents(spark, texts), find_frequent_pairs(queries_df)),
        queries_df,
        5,
    )
    assert (result_df.columns, result_df.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


@given(
    arrays(int, (6, 5), elements=st.sampled_from([0, 0, 1, 4, 9])),
    arrays(int, 5, elements=st.integers(1, 9)),
)
def test_document_scores_never_exceed_prefix_bounds(impacts, weights):
    pairs = np.array(list(combinations(range(5), 2)))
    maxima = weights * impacts.max(axis=0)
    joint_impacts = impacts[:, pairs] * impacts[:, pairs].all(axis=2, keepdims=True)
    joint_maxima = np.column_stack(
        [joint_impacts.max(axis=0), joint_impacts.sum(axis=2).max(axis=0)]
    )
    bound_reductions = maxima[pairs].sum(axis=1) - compute_pair_upper_bounds(
        weights[pairs], maxima[pairs], joint_maxima
    )
    bounds = np.array(
        prefix_bounds(
            maxima.tolist(), np.column_stack([pairs, bound_reductions]).tolist()
        )
    )
    assert ((impacts * weights).cumsum(axis=1) <= bounds[1:]).all()
    assert (bounds[1:] <= maxima.cumsum()).all() and (np.diff(bounds) >= 0).all()


def test_pair_bounds_prune_more_candidates_than_per_term_bounds(spark, monkeypatch):
    texts = [make_skewed_text(seed, 12) for seed in range(6000)]
    terms = VOCABULARY[10:300:12]
    pairs = list(combinations(range(len(terms)), 2))
    term_pairs = [(terms[a], terms[b]) for a, b in pairs]
    index = build_lexical_index(documents(spark, texts), term_pairs, shard_bytes=10_000)
    shards = list(
        read_shards(
            index.shards.toArrow().to_batches(), pa.array(terms, pa.large_binary())
        )
    )
    pair_doc_ids = {
        doc_id for shard in shards for doc_id in shard.doc_ids[shard.intersection(0)]
    }
    assert (
        pair_doc_ids
        == {
            doc_id
            for doc_id, text in enumerate(texts)
            if set(term_pairs[0]) <= set(text.split())
        }
        != set()
    )

    weights = index.scoring.weights(sum(shard.sizes for shard in shards), index.n_docs)
    pairs_by_term = defaultdict(list)
    for pair_id, (a, b) in enumerate(pairs):
        pairs_by_term[a].append((pair_id, b))

    def run_search():
        search = ItemSearch(np.arange(len(terms)), weights, pairs_by_term, 5)
        for shard in shards:
            search.visit(shard)
        return search

    with_pair_bounds = run_search()
    monkeypatch.setattr(
        lexical_search, "prefix_bounds", lambda maxima, _: prefix_bounds(maxima, [])
    )
    with_term_bounds = run_search()
    assert with_pair_bounds.doc_ids.tolist() == with_term_bounds.doc_ids.tolist()
    assert with_pair_bounds.n_candidates < 0.95 * with_term_bounds.n_candidates
