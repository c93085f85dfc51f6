"""Test on synthetic text that a saved and reloaded index returns the same results as a freshly built one."""

import pytest
from pyspark.errors import AnalysisException

from riskloom.llm.lexical_index import Bm25, build_lexical_index, find_frequent_pairs
from riskloom.llm.lexical_search import search_items
from riskloom.llm.lexical_store import load_lexical_index, save_lexical_index
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.llm.test_lexical_search import (
    ITEM_SCHEMA,
    brute_force_search,
    make_skewed_text,
)


def test_reloaded_index_matches_brute_force_on_unseen_queries(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_skewed_text(seed, 3 + seed % 30) for seed in range(300)),
    ]
    pairs = find_frequent_pairs(documents(spark, texts[:30]))
    save_lexical_index(
        build_lexical_index(documents(spark, texts), pairs, shard_bytes=2000),
        str(tmp_path),
    )

    index = load_lexical_index(spark, str(tmp_path))
    items = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(make_skewed_text(1000 + seed, seed) for seed in range(15)),
            ]
        )
    )
    result_df = search_items(index, spark.createDataFrame(items, ITEM_SCHEMA), 4)
    assert sorted(map(tuple, result_df.collect())) == brute_force_search(
        enumerate(texts), items, 4
    )
    assert index.pairs == pairs != []


def test_empty_index_preserves_scoring_and_is_not_overwritten(spark, tmp_path):
    save_lexical_index(
        build_lexical_index(documents(spark, []), scoring=Bm25(12, 75)), str(tmp_path)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        save_lexical_index(
            build_lexical_index(documents(spark, ["one"])), str(tmp_path)
        )
    index = load_lexical_index(spark, str(tmp_path))
    assert (index.scoring, index.pairs, index.n_docs) == (Bm25(12, 75), [], 0)
    assert (
        search_items(
            index, spark.createDataFrame([(0, "one")], ITEM_SCHEMA), 3
        ).collect()
        == []
    )


def test_load_raises_when_header_is_missing(spark, tmp_path):
    build_lexical_index(documents(spark, ["one"])).shards.write.parquet(
        str(tmp_path / "shards")
    )
    with pytest.raises(FileNotFoundError, match="no complete"):
        load_lexical_index(spark, str(tmp_path))
