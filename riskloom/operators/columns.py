"""General DataFrame helpers for NaN handling, unions, column selection and pivoting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from riskloom.functions.arrays import quote, nan_to_null_sql
from riskloom.runtime import map_concurrently
from riskloom.schema import FOLDS, SPLITS


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace every NaN with null."""
    return df.selectExpr(
        *(
            f"{nan_to_null_sql(name, dtype)} AS {quote(name)}"
            for name, dtype in df.dtypes
        )
    )


def union_with_tag(dfs: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Union the DataFrames by name, with each one's key in a leading ``tag_col`` column."""
    tagged_dfs = [df.select(lit(key).alias(tag_col), "*") for key, df in dfs.items()]
    return reduce(DataFrame.unionByName, tagged_dfs)


def for_each_split(
    spark: SparkSession, job: Callable[[str], DataFrame], splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Run ``job`` for all splits concurrently and union the results, tagged with a ``split`` column."""
    return union_with_tag(
        dict(zip(splits, map_concurrently(spark, job, splits))), "split"
    )


def group_names_by_prefix(
    names: Iterable[str],
    prefixes: Sequence[str],
    excluded_substrings: Sequence[str] = (),
) -> dict[str, list[str]]:
    """Group names by prefix, excluding those that contain any of the substrings. Matching is literal."""
    filtered_names = [
        name
        for name in names
        if not any(substring in name for substring in excluded_substrings)
    ]
    return {
        prefix: [name for name in filtered_names if name.startswith(prefix)]
        for prefix in prefixes
    }


def pivot_folds(
    df: DataFrame, keys: Sequence[str], value_col: str, folds: Sequence[int] = FOLDS
) -> DataFrame:
    """Pivot ``value_col`` by fold into the columns ``fold_0``, ``fold_1``, ...; null where a fold has no value."""
    columns = [
        F.max(when(col("fold") == fold, col(value_col))).alias(f"fold_{fold}")
        for fold in folds
    ]
    return df.groupBy(*keys).agg(*columns)
