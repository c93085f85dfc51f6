"""Tests that wide tables are processed in slices of bounded size, regardless of row or column count."""

from riskloom.functions.vectorized import MAX_SLICE_CELLS
from riskloom.operators import feature_table
from riskloom.operators.feature_table import FeatureTable


def test_wide_table_is_rounded_in_bounded_slices(spark, monkeypatch):
    monkeypatch.setattr(
        feature_table, "rounded", lambda values, places: values + values.size
    )
    df = spark.range(0, 600, 1, 1).selectExpr("array_repeat(0D, 4000) AS values")
    slice_sizes_df = (
        FeatureTable(df, dict.fromkeys(map(str, range(4_000)), "double"))
        .rounded(9)
        .rows
    )
    max_slice_size, n_rows = slice_sizes_df.selectExpr(
        "max(values[0])", "count(*)"
    ).first()
    assert 0 < max_slice_size <= MAX_SLICE_CELLS and n_rows == 600
