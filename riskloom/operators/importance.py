"""Feature importance from stored trees and permutation reports, and importance-based feature selection."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
)

from riskloom.operators.columns import pivot_folds
from riskloom.schema import FOLDS

_FEATURE_KEYS = ["algorithm", "feature"]

# For these algorithms, folds that never use a feature are excluded from its mean; for others they count as 0.
SKIP_UNUSED_FOLDS_ALGORITHMS = ("shallow",)


def _rank_within_algorithm(order_by: Column) -> Column:
    return row_number().over(
        Window.partitionBy("algorithm").orderBy(order_by, "feature")
    )


def count_splits(nodes_df: DataFrame) -> DataFrame:
    """Count the tree splits (``n_splits``) per algorithm, fold and used feature."""
    return (
        nodes_df.filter("yes_node <> -1")
        .groupBy(*_FEATURE_KEYS, "fold")
        .agg(count("*").alias("n_splits"))
    )


def pivot_split_counts(nodes_df: DataFrame, folds: Sequence[int] = FOLDS) -> DataFrame:
    """Pivot the split counts of each used feature into one column per fold."""
    return pivot_folds(count_splits(nodes_df), _FEATURE_KEYS, "n_splits", folds).fillna(
        0
    )


def compute_mean_split_importance(
    nodes_df: DataFrame,
    skip_unused_folds_for: Collection[str] = SKIP_UNUSED_FOLDS_ALGORITHMS,
) -> DataFrame:
    """Compute each used feature's mean split count across fold models and rank it within its algorithm."""
    model_counts_df = nodes_df.groupBy("algorithm").agg(
        count_distinct("fold").alias("n_models")
    )
    totals_df = (
        count_splits(nodes_df)
        .groupBy(*_FEATURE_KEYS)
        .agg(
            F.sum("n_splits").alias("n_splits"),
            count("*").cast("int").alias("folds_used"),
        )
    )
    divisor = when(
        col("algorithm").isin(*skip_unused_folds_for), col("folds_used")
    ).otherwise(col("n_models"))
    means_df = totals_df.join(model_counts_df, "algorithm").select(
        *_FEATURE_KEYS,
        "folds_used",
        (col("n_splits") / divisor).alias("mean_importance"),
    )
    return means_df.withColumn(
        "importance_rank", _rank_within_algorithm(desc("mean_importance"))
    )


def unused_features(features_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return the input features that no fold model of their algorithm splits on, with a mean importance of 0."""
    unused_df = features_df.select(*_FEATURE_KEYS).join(
        nodes_df.filter("yes_node <> -1"), _FEATURE_KEYS, "left_anti"
    )
    return unused_df.withColumn("mean_importance", lit(0.0))


def build_importance_report(
    features_df: DataFrame, nodes_df: DataFrame, folds: Sequence[int] = FOLDS
) -> DataFrame:
    """Report the per-fold, total and mean split counts of each input feature. All are 0 for unused features."""
    means_df = compute_mean_split_importance(nodes_df).select(
        *_FEATURE_KEYS, "mean_importance"
    )
    report_df = (
        features_df.join(pivot_split_counts(nodes_df, folds), _FEATURE_KEYS, "left")
        .join(means_df, _FEATURE_KEYS, "left")
        .fillna(0)
    )
    return report_df.withColumn("n_splits", sum(col(f"fold_{fold}") for fold in folds))


def mean_permutation_importance(reports_df: DataFrame) -> DataFrame:
    """Average ``score_diff`` over the folds that report it and rank the features, largest score drop first."""
    fold_diffs_df = reports_df.groupBy(*_FEATURE_KEYS, "fold").agg(
        F.max("score_diff").alias("score_diff")
    )
    sorted_diffs_df = fold_diffs_df.groupBy(*_FEATURE_KEYS).agg(
        sort_array(collect_list("score_diff")).alias("differences")
    )
    # Sum in sorted order so that features with the same differences get identical floating-point means.
    total = aggregate("differences", lit(0.0), lambda acc, x: acc + x)
    means_df = sorted_diffs_df.select(
        *_FEATURE_KEYS,
        size("differences").alias("n_folds"),
        try_divide(total, size("differences")).alias("mean_diff"),
    )
    return means_df.withColumn(
        "importance_rank", _rank_within_algorithm(asc_nulls_last("mean_diff"))
    )


def select_by_permutation(
    candidates_df: DataFrame, importance_df: DataFrame
) -> DataFrame:
    """Flag each (algorithm, feature, threshold) row as ``kept`` if its ``mean_diff`` is below the threshold.

    Features with no permutation report or a null threshold are always kept.
    """
    is_selected = coalesce(col("mean_diff") < col("threshold"), lit(True))
    return candidates_df.join(importance_df, _FEATURE_KEYS, "left").select(
        *_FEATURE_KEYS, "mean_diff", is_selected.alias("kept")
    )
