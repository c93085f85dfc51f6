"""Tests that operators return correct results and spread work across tasks under key skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, md5, spark_partition_id

from riskloom.operators import gather, ordering
from riskloom.operators.history import history_table
from riskloom.operators.ordering import running_totals, sort_into_blocks, with_id_order
from riskloom.operators.skew import join_lookup, split_by_group_size
from riskloom.runtime import materialize
from riskloom.sources.inputs import Inputs
from tests.helpers import assert_same_rows, to_pandas, get_physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(0, 600, 1, 4).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 97) AS key", "id % 3 AS score"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join_when_too_large_to_broadcast(
    spark, rows, as_if_large, how
):
    lookup_df = spark.range(0, 120, 3).selectExpr("id AS key", "-id AS label")
    assert_same_rows(
        join_lookup(rows, lookup_df, ["key"], how), rows.join(lookup_df, ["key"], how)
    )


def test_join_lookup_spreads_hot_key_across_tasks(spark, rows, as_if_large):
    joined_df = join_lookup(rows, spark.range(100).toDF("key"), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert to_pandas(joined_df).query("key == 0")["task"].nunique() == 4


@pytest.mark.parametrize("size, n_large", [(1000, 0), (10, 1), (3, 10)])
def test_groups_are_split_by_size(rows, as_if_large, size, n_large):
    small_groups_df, large_groups_df = split_by_group_size(rows, ["key"], size)
    large_keys = to_pandas(large_groups_df)["key"] if large_groups_df else []
    assert len(set(large_keys)) == n_large
    assert small_groups_df.count() + len(large_keys) == 600
    assert to_pandas(small_groups_df)["key"].value_counts().max() <= size


def test_group_histories_splits_pooled_account_into_bounded_chunks(
    spark, portfolio, monkeypatch
):
    monkeypatch.setattr(gather, "MAX_GATHERED_ROWS", 100)
    monkeypatch.setattr(gather, "PIECE_ROWS", 50)
    panel = Inputs(spark, portfolio).panel("train")
    histories = gather.group_histories(
        panel.statements, panel.keys, gather.build_statement_columns(panel, ["p_2"])
    )
    sizes = to_pandas(
        histories.whole.union(histories.pieces).select(
            F.size("statements").alias("size")
        )
    )["size"]
    assert sizes.max() <= 100
    assert sizes.sum() == panel.statements.select("statement_id").distinct().count()


def test_running_totals_match_pandas_cumsum(rows, as_if_large):
    totals_pdf = to_pandas(
        running_totals(rows, ["key"], [desc("score"), "id"], {"id": col("id")})
    )
    ids_by_key = totals_pdf.sort_values(
        ["score", "id"], ascending=[False, True]
    ).groupby("key")["id"]
    assert totals_pdf["cum_id"].equals(ids_by_key.cumsum().sort_index())
    assert totals_pdf["total_id"].equals(ids_by_key.transform("sum").sort_index())


def test_running_totals_shuffle_input_once(rows, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    result_df = running_totals(rows, ["key"], ["id"], {"score": col("score")})
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert (
        "Exchange" not in get_physical_plan(result_df).partition("BroadcastExchange")[0]
    )


def test_customer_joins_avoid_unspillable_shuffled_hash_join(
    spark, portfolio, as_if_large
):
    inputs = Inputs(spark, portfolio)
    labelled_df = join_lookup(
        inputs.statements("train"), inputs.labels(), ["customer_id"]
    )
    for joined_df in (
        labelled_df,
        history_table(inputs.panel("train"), ["p_2_median"], inputs.labels()).rows,
    ):
        assert "ShuffledHashJoin" not in get_physical_plan(joined_df)


def test_sort_into_blocks_spreads_hot_key_ties_across_tasks(rows, as_if_large):
    blocks_df = sort_into_blocks(
        rows.withColumn("score", lit(1)), ["key"], ["score", "id"]
    )
    assert (
        to_pandas(blocks_df.withColumn("task", spark_partition_id()))
        .query("key == 0")["task"]
        .nunique()
        >= 4
    )


def test_id_order_matches_customer_id_sort_order(rows, as_if_large):
    result_pdf = to_pandas(
        with_id_order(rows.select(md5(col("id").cast("string")).alias("customer_id")))
    )
    assert result_pdf.sort_values("customer_id")["id_order"].diff().min() > 0
