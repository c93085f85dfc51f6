"""Tests for vantage-point tree and norm-bucket search against a brute-force inner product reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from riskloom.llm import norm_search, vantage_search
from riskloom.llm.norm_search import BucketingConfig, top_inner_products
from riskloom.llm.queries import approximate_neighbours, exact_top_products, read_table
from riskloom.llm.vantage_search import build_index, nearest_neighbours, search_index
from riskloom.llm.vectors import TopK, recall
from riskloom.runtime import materialize

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

INVALID_VECTORS = [
    None,
    [1.0, None, 0.0],
    [float("nan"), 1.0, 1.0],
    [1.0, float("-inf"), 1.0],
]


def brute_force_search(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [
            (query_id, rank, int(ids[i]), scores[i].item())
            for rank, i in enumerate(top_indices, 1)
        ]
    return rows


def make_random_vectors(count, dim=3):
    """Generate random vectors keyed by ID, with widely varying norms and a third of them identical."""
    rng = np.random.default_rng(count)
    points = rng.normal(size=(count, dim)) * rng.lognormal(0, 0.4, (count, 1))
    points[::3] = points[0]
    return dict(enumerate(points.tolist()))


def make_vectors_df(spark, vectors):
    """Build a DataFrame of the vectors plus a duplicate row, invalid rows and columns that clash with internal ones."""
    rows = [
        *vectors.items(),
        (7, vectors[7]),
        (None, vectors[1]),
        *((-7 * n, v) for n, v in enumerate(INVALID_VECTORS, 1)),
    ]
    return spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS vector", "2 AS shard", "3 AS score"
    )


def make_arrow_table(vectors):
    return pa.table(
        {
            "vec_id": list(vectors),
            "vector": list(vectors.values()),
            "shard": [0] * len(vectors),
        }
    )


@pytest.fixture
def products_taken(monkeypatch):
    product_counts, original_scan = [], TopK.scan

    def counting_scan(self, rows, ids, vectors):
        product_counts.append(len(rows) * len(ids))
        original_scan(self, rows, ids, vectors)

    monkeypatch.setattr(TopK, "scan", counting_scan)
    return product_counts


def test_tree_search_is_exact_by_default_and_has_high_recall_when_relaxed(spark):
    vectors = make_random_vectors(900)
    df = make_vectors_df(spark, vectors | {910: [0.0, 0.0, 0.0], 917: []})
    index = materialize(build_index(df, shard_rows=300, leaf_rows=5))
    expected = brute_force_search(vectors, range(0, 900, 7), 6)
    queries = df.filter("vec_id % 7 = 0")
    assert sorted(search_index(index, queries, 6, block_rows=50).collect()) == expected
    assert (
        recall(
            search_index(index, queries, 6, 1.25),
            spark.createDataFrame(expected, RESULT_SCHEMA),
        )
        >= 0.9
    )


def test_tree_pruning_increases_with_relaxation(products_taken):
    points = np.random.default_rng(0).normal(size=(4000, 6))
    shard = make_arrow_table(
        dict(enumerate((points / np.linalg.norm(points, axis=1)[:, None]).tolist()))
    )
    tree = pa.Table.from_pylist(vantage_search._build_tree(shard, 16))
    scan_fractions = []
    for relaxation in (1, 2):
        products_taken.clear()
        vantage_search._search_tree(5, relaxation, tree, shard[:100])
        scan_fractions.append(sum(products_taken) / (100 * 4000))
    assert scan_fractions[1] < 0.6 * scan_fractions[0] < 0.25


@pytest.mark.parametrize(
    "bucketing",
    [
        BucketingConfig(),
        BucketingConfig(rows=9, switch_cosine=0),
        BucketingConfig(switch_cosine=2),
    ],
)
def test_bucket_search_is_exact_for_each_pruning_strategy(spark, bucketing):
    vectors = make_random_vectors(900) | {910: [0.0, 0.0, 0.0], 917: [-40.0, 0.0, 0.0]}
    df = make_vectors_df(spark, vectors | {917: [-40.0]})
    result = top_inner_products(
        df,
        df.filter("vec_id % 7 = 0"),
        5,
        4,
        bucketing=bucketing,
        shard_rows=400,
        block_rows=70,
    )
    quantized = {
        vec_id: np.floor(4 * np.array(vector)).astype(int)
        for vec_id, vector in vectors.items()
    }
    assert sorted(result.collect()) == brute_force_search(
        quantized, [vec_id for vec_id in quantized if vec_id % 7 == 0], 5
    )


def test_low_norm_buckets_are_pruned(products_taken):
    shard = make_arrow_table(make_random_vectors(6000, 8))
    norm_search._search_buckets(shard, shard[1:101], 5, BucketingConfig())
    assert sum(products_taken) < 0.25 * 100 * 6000


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_handles_fewer_than_k_candidates_and_empty_inputs(spark, search):
    df = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [-2.0, 1.0]), (2, [-2.0])], VECTOR_SCHEMA
    )
    assert sorted(search(df, df.filter("vec_id = 0"), 5).collect()) == [
        (0, 1, 1, -2.0),
        (0, 2, 2, -2.0),
    ]
    assert (
        search(df.limit(0), df, 5).collect()
        == search(df, df.limit(0), 5).collect()
        == []
    )


def test_large_component_raises_only_when_scores_overflow_long(spark):
    df = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [2e7, 1.0]), (2, [2e7, 0.0])], VECTOR_SCHEMA
    )
    pair_df = df.filter("vec_id < 2")
    assert sorted(top_inner_products(pair_df, pair_df, 5, 256).collect()) == [
        (0, 1, 1, 2e7 * 256**2),
        (1, 1, 0, 2e7 * 256**2),
    ]
    with pytest.raises(PythonException, match="does not fit a long"):
        top_inner_products(df, df, 5, 256)


def test_index_shuffle_size_does_not_grow_with_query_block_count(spark):
    vectors = spark.createDataFrame(
        list(enumerate(np.random.default_rng(0).normal(size=(2000, 32)).tolist())),
        VECTOR_SCHEMA,
    )
    index = materialize(build_index(vectors, shard_rows=500))
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    totals = [get_shuffle_write_bytes()]
    for n_queries in (4, 20):
        assert (
            search_index(
                index, vectors.filter(f"vec_id < {n_queries}"), 1, block_rows=4
            ).count()
            == n_queries
        )
        totals.append(get_shuffle_write_bytes())
    one_block_bytes, five_block_bytes = np.diff(totals)
    assert 2000 * 32 * 8 < one_block_bytes < five_block_bytes < 1.1 * one_block_bytes


def test_queries_against_brute_force_on_sample_embeddings(spark, tables):
    vectors = {
        row.vec_id: np.array(row.embedding)
        for row in read_table(spark, tables, "embeddings").collect()
    }
    expected = brute_force_search(
        vectors, [vec_id for vec_id in sorted(vectors) if vec_id % 20 == 0], 20
    )
    assert (
        recall(
            approximate_neighbours(spark, tables),
            spark.createDataFrame(expected, RESULT_SCHEMA),
        )
        >= 0.9
    )

    quantized = {
        vec_id: np.floor(256 * vector).astype(int) for vec_id, vector in vectors.items()
    }
    expected = brute_force_search(
        quantized, [vec_id for vec_id in sorted(quantized) if vec_id % 50 == 0], 5
    )
    assert sorted(exact_top_products(spark, tables).collect()) == expected
