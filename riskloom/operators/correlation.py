"""Pearson correlations across many columns, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, try_divide, when

from riskloom.functions.arrays import get_name_at, pack_columns
from riskloom.functions.vectorized import to_numpy_matrix, slice_batches

_BLOCK_ROWS = 4096

_PAIR_MOMENTS_SCHEMA = "a int, b int, n double, mean_a double, mean_b double, squares_a double, squares_b double, products double"


class _Moments(NamedTuple):
    """Square moment matrices. Entry [a, b] describes column a over the rows where neither a nor b is missing."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_block_moments(values: np.ndarray) -> _Moments:
    is_present = ~np.isnan(values)
    indicator = is_present.astype(np.float64)
    # Centre each column on its median to avoid catastrophic cancellation in the sums of squares.
    median = np.nan_to_num(
        np.sort(values, axis=0)[is_present.sum(axis=0) // 2, np.arange(values.shape[1])]
    )
    centred = np.where(is_present, values - median, 0)
    n = indicator.T @ indicator
    sums = centred.T @ indicator
    raw_squares = np.square(centred).T @ indicator
    shift = sums / np.maximum(n, 1)
    mean = median[:, None] + shift
    squares = raw_squares - sums * shift

    # Rounding error can leave spurious variance in a column that is constant on a pair's rows. Recompute those entries.
    is_unstable = (raw_squares > 0) & (squares <= 1e-9 * raw_squares)
    for b in np.flatnonzero(is_unstable.any(axis=0)):
        unstable_cols = np.flatnonzero(is_unstable[:, b])
        pair_values = values[np.ix_(is_present[:, b], unstable_cols)]
        minimum = np.nanmin(pair_values, axis=0)
        mean[unstable_cols, b] = minimum + np.nanmean(pair_values - minimum, axis=0)
        squares[unstable_cols, b] = np.nansum(
            np.square(pair_values - mean[unstable_cols, b]), axis=0
        )
    return _Moments(n, mean, squares, centred.T @ centred - sums * shift.T)


def _merge(left: _Moments, right: _Moments) -> _Moments:
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    return _Moments(
        n,
        np.where(left.n == 0, right.mean, left.mean + delta * right_weight),
        left.squares + right.squares + delta * delta * left.n * right_weight,
        left.products + right.products + delta * delta.T * left.n * right_weight,
    )


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch], n_cols: int
) -> Iterator[pa.RecordBatch]:
    blocks = (
        _compute_block_moments(to_numpy_matrix(batch["values"]))
        for batch in slice_batches(batches, _BLOCK_ROWS)
    )
    n, mean, squares, products = reduce(
        _merge, blocks, _Moments(*np.zeros((4, n_cols, n_cols)))
    )
    a, b = (index.astype(np.int32) for index in np.triu_indices(n_cols))
    columns = [
        a,
        b,
        n[a, b],
        mean[a, b],
        mean[b, a],
        squares[a, b],
        squares[b, a],
        products[a, b],
    ]
    yield pa.record_batch(
        columns, names=[field.split()[0] for field in _PAIR_MOMENTS_SCHEMA.split(", ")]
    )


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for each pair of columns with ``feature_a`` <= ``feature_b``.

    The correlation is null if fewer than two rows have both values or either column is constant on those rows.
    Each partition is reduced to moment matrices with a few matrix products, and only those are shuffled.
    """
    names = sorted(columns)
    n_cols = len(names)
    packed_df = df.select(pack_columns(df, names).alias("values"))
    moments_df = packed_df.mapInArrow(
        lambda batches: _compute_partition_moments(batches, n_cols),
        _PAIR_MOMENTS_SCHEMA,
    )

    pair_window = Window.partitionBy("a", "b")
    n = col("n")

    def compute_mean_delta(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def sum_squares(side: str) -> Column:
        mean = when(n > 0, col(f"mean_{side}"))
        has_variance = (F.max(f"squares_{side}") > 0) | (F.min(mean) < F.max(mean))
        return when(
            has_variance, F.sum(col(f"squares_{side}") + n * col(f"gap_{side}") ** 2)
        )

    cross_products = F.sum(col("products") + n * col("gap_a") * col("gap_b"))
    pairs_df = (
        moments_df.withColumns(
            {"gap_a": compute_mean_delta("a"), "gap_b": compute_mean_delta("b")}
        )
        .groupBy("a", "b")
        .agg(
            F.sum(n).cast("bigint").alias("n_pairs"),
            try_divide(cross_products, sqrt(sum_squares("a") * sum_squares("b"))).alias(
                "r"
            ),
        )
    )
    return pairs_df.select(
        get_name_at(names, "a").alias("feature_a"),
        get_name_at(names, "b").alias("feature_b"),
        "n_pairs",
        expr("IF(a = b OR abs(r) > 1, signum(r), r) AS correlation"),
    )
