"""Test that merging packed per-customer summaries matches merging them row by row."""

import math

from riskloom.operators.gather import group_histories
from riskloom.operators.summaries import (
    merge_packed_summaries,
    merge_summaries,
    build_packed_summaries,
    summarize_chunks,
)
from riskloom.runtime import create_local_dataframe, materialize
from tests.helpers import get_physical_plan


def test_packed_summaries_avoid_shuffle_and_match_row_wise_merge(spark):
    series = [
        [1, 3, 6, 10],
        [None, None, 2, 4],
        [2, 4, None, None],
        [None] * 4,
        [math.inf] * 4,
        [5, 7],
    ]
    rows = [
        (key, step, [x, 1.0])
        for key, values in enumerate(series)
        for step, x in enumerate(values)
    ]
    rows, columns = create_local_dataframe(
        spark, rows, "key int, moment int, values array<double>"
    ).coalesce(1), ["a", "b"]
    early, late = (
        materialize(group_histories(rows.filter(f"moment div 2 = {n}"), ["key"]).whole)
        for n in (0, 1)
    )
    packed = build_packed_summaries(early, ["key"], columns)
    assert "Exchange" not in get_physical_plan(packed)

    joined = packed.join(
        build_packed_summaries(late, ["key"], columns).toDF("key", "others"),
        "key",
        "left",
    )
    merged = joined.select(
        "key",
        merge_packed_summaries("summaries", "coalesce(others, array())").alias(
            "merged"
        ),
    )
    expected = merge_summaries(
        summarize_chunks(early.union(late), ["key"], columns), ["key"]
    )
    assert sorted(merged.selectExpr("key", "inline(merged)").collect()) == sorted(
        expected.collect()
    )
