"""Test that source mixing meets its targets to within half a document and samples documents without bias."""

from collections import Counter

import numpy as np
import pytest

from riskloom.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    pivotal_round,
    plan_mix,
)
from riskloom.llm.queries import source_mix, source_weights
from tests.helpers import to_pandas
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, words_of

CORPUS_SCHEMA = "doc_id long, text string, source string"


def assert_near_targets(plan):
    for _, rows in plan.groupby("source", dropna=False):
        assert rows["source_size"].iloc[0] == rows["size"].sum()
        assert (
            abs(rows["taken"].sum() - rows["target"].iloc[0])
            <= rows["size"].max() / 2 + 1e-6
        )
        sampling_rate = rows["target"].iloc[0] / max(rows["size"].sum(), 1)
        assert (
            rows["copies"]
            .between(np.floor(sampling_rate), np.ceil(sampling_rate))
            .all()
        )


def test_capped_targets_redistribute_excess():
    targets = compute_capped_targets(
        np.array([3.0, 1, 2, 0]), np.array([10.0, 500, 50, 99]), 120
    )
    assert targets.tolist() == [10, 60, 50, 0]
    assert compute_capped_targets(
        np.array([1.0, 1]), np.array([3.0, 4]), 100
    ).tolist() == [3, 4]


def test_pivotal_rounding_preserves_total_and_expected_values():
    fractions = [0.2, 0.9, 0.5, 0.0, 0.35, 0.7, 0.6]
    sizes = [40, 7, 7, 3, 0, 1, 25]
    outcomes = np.array(
        [
            pivotal_round(fractions, sizes, draws)
            for draws in np.random.default_rng(0).random((20_000, 7))
        ]
    )
    np.testing.assert_allclose(outcomes @ sizes, np.dot(fractions, sizes))
    np.testing.assert_allclose(outcomes.mean(axis=0), fractions, atol=0.012)
    assert ((outcomes % 1 != 0).sum(axis=1) <= 1).all()


def test_plan_is_deterministic_with_deep_tree_and_skewed_source(spark):
    rows = [
        (n, prose(n, 5 + n % 23), "hot" if n % 4 else ["Z", "é", None][n % 3])
        for n in range(600)
    ]
    rows += [(1000 + n, text, "hot") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (2000, None, "blank"),
        (None, "a b", "Z"),
    ]
    docs_df = spark.createDataFrame(rows, CORPUS_SCHEMA)
    plan, repartitioned_plan = (
        to_pandas(plan_mix(df, source_weights, 1.5, fan_in=8).orderBy("doc_id"))
        for df in (docs_df, docs_df.repartition(3))
    )
    assert plan.equals(repartitioned_plan)
    assert sorted(plan["size"]) == sorted(len(words_of(text)) for _, text, _ in rows)
    assert_near_targets(plan)
    assert plan.groupby("source", dropna=False)[
        "target"
    ].first().sum() == pytest.approx(1.5 * plan["size"].sum())


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = spark.createDataFrame(
        [(n, prose(n, 90), source) for n, source in enumerate([None, "é", "a", "Z"])],
        CORPUS_SCHEMA,
    )
    plan = plan_mix(docs_df, source_weights, 1.0)
    assert {row.source: row.target for row in plan.collect()} == {
        "Z": 120,
        "a": 40,
        "é": 80,
        None: 120,
    }


def test_mix_replicates_and_drops_whole_rows(spark):
    rows = [
        (1, prose(1, 50_000), "twice", 7, 8),
        (2, "a b", None, 7, 8),
        (2, "a b", None, 7, 8),
        (3, "c", "no", 7, 8),
    ]
    docs_df = spark.createDataFrame(rows, f"{CORPUS_SCHEMA}, copies int, row int")
    mixed_df = mix_sources(docs_df, {"twice": 1, None: 1}, budget=5)
    assert Counter(mixed_df.collect()) == {rows[0]: 2, rows[1]: 4}


def test_plan_covers_all_rows_and_rounds_texts_with_duplicate_ids_separately(spark):
    rows = [([None, 7][n % 2], prose(n, 10), "web") for n in range(200)] + [
        (8, "a b c", "web")
    ] * 3
    docs_df = spark.createDataFrame(rows, CORPUS_SCHEMA)
    plan = plan_mix(docs_df, {"web": 1}, 1.25, fan_in=16).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == {
        (None, 10): 100,
        (7, 10): 100,
        (8, 3): 3,
    }
    assert abs(sum(row.taken for row in plan) - 1.25 * 2009) <= 5
    mixed_rows = mix_sources(docs_df, {"web": 1}, 1.25, fan_in=16).collect()
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_mix_handles_empty_input(spark):
    assert (
        mix_sources(spark.createDataFrame([], CORPUS_SCHEMA), source_weights).collect()
        == []
    )


def test_query_meets_source_targets(spark, tables):
    plan = to_pandas(source_mix(spark, tables))
    assert plan["doc_id"].is_unique and (plan["taken"] <= 2 * plan["size"]).all()
    assert_near_targets(plan)


def test_query_targets_match_water_filling_reference(spark, tables):
    sizes = Counter()
    for row in spark.read.parquet(f"{tables}/documents.parquet").collect():
        sizes[row.source] += len(words_of(row.text))
    weights = dict(zip(sorted(sizes), [3, 1, 2] * len(sizes)))
    low = 0
    high = 2 * sizes.total()
    for _ in range(100):
        level = (low + high) / 2
        targets = {
            source: min(level * weights[source], 2 * size)
            for source, size in sizes.items()
        }
        low, high = (
            (level, high)
            if sum(targets.values()) < 1.5 * sizes.total()
            else (low, level)
        )
    assert dict(
        source_mix(spark, tables).select("source", "target").distinct().collect()
    ) == pytest.approx(targets)
