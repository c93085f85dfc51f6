"""Distinct counts and quantiles of every column from mergeable sketches, in one pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    max_by,
    min_by,
    posexplode,
)

from riskloom.functions.arrays import get_name_at, quote, unpivot, nan_to_null_sql
from riskloom.panel import Panel

# An HLL sketch with 2^14 registers has a standard error of 0.8% and is exact at very low cardinality.
_DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a normalized rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8_000

# Tree aggregation fan-in: merge sketches in groups of this many tasks first, so no single task receives them all.
_TASKS_PER_BRANCH = 1_000


def _build_column_sketches(
    long_df: DataFrame, sketch: Column, merge_agg: Column
) -> DataFrame:
    """Return the non-null count ``n`` and merged ``sketch`` for each column index (``slot``)."""
    return (
        long_df.withColumn(
            "branch", expr(f"spark_partition_id() div {_TASKS_PER_BRANCH}")
        )
        .groupBy("slot", "branch")
        .agg(count("x").alias("n"), sketch.alias("sketch"))
        .groupBy("slot")
        .agg(F.sum("n").alias("n"), merge_agg.alias("sketch"))
    )


def approximate_distinct(rows: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count."""
    dtypes = dict(rows.dtypes)

    def hash_columns(columns: Sequence[str]) -> Column:
        exprs = (
            f"IF({nan_to_null_sql(name, dtypes[name])} IS NULL, NULL, xxhash64({quote(name)}))"
            for name in columns
        )
        return expr(f"array({', '.join(exprs)})")

    long_df = unpivot(rows, rows.columns, hash_columns)
    # An unmerged sketch's estimate depends on row order. Union it with itself to make the estimate deterministic.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return _build_column_sketches(
        long_df, hll_sketch_agg("x", _DISTINCT_SKETCH_BITS), hll_union_agg("sketch")
    ).select(
        get_name_at(rows.columns).alias("column_name"),
        col("n").alias("n_present"),
        estimate.alias("n_distinct"),
    )


def approximate_edges(panel: Panel, n_bins: int = 20) -> DataFrame:
    """Estimate the interior ``n_bins``-quantiles of each non-empty numeric feature. Each edge is an observed value."""
    sketch = kll_sketch_agg_double("x", _QUANTILE_SKETCH_SIZE)
    sketches = _build_column_sketches(
        panel.cells(panel.numeric), sketch, kll_merge_agg_double("sketch")
    )
    edges = kll_sketch_get_quantile_double(
        "sketch", lit([k / n_bins for k in range(1, n_bins)])
    )
    return (
        sketches.filter("n > 0")
        .select(
            "slot", col("n").alias("n_values"), posexplode(edges).alias("step", "edge")
        )
        .select(
            get_name_at(panel.numeric).alias("feature"),
            (col("step") + 1).alias("k"),
            "n_values",
            "edge",
        )
    )


def find_binary_features(panel: Panel) -> DataFrame:
    """Return the features that have exactly two distinct values, with both values and their counts.

    A first pass prunes features whose approximate distinct count exceeds two. Only the few remaining
    candidates are rescanned and counted exactly.
    """
    features = panel.statements.drop(*panel.keys, panel.date, panel.statement_id)
    estimates = approximate_distinct(features).filter("n_distinct BETWEEN 1 AND 2")
    candidates = sorted(row.column_name for row in estimates.take(len(panel.features)))
    frequencies = (
        panel.cells(candidates).filter("x IS NOT NULL").groupBy("slot", "x").count()
    )
    return (
        frequencies.groupBy(get_name_at(candidates).alias("feature"))
        .agg(
            F.min("x").alias("low_value"),
            F.max("x").alias("high_value"),
            min_by("count", "x").alias("n_low"),
            max_by("count", "x").alias("n_high"),
            ((F.min("x") == 0) & (F.max("x") == 1)).alias("is_zero_one"),
            count("*").alias("n_values"),
        )
        .filter("n_values = 2")
        .drop("n_values")
    )
