"""Class counts and partitioning for training sets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskloom.operators.feature_table import FeatureTable

# Training makes hundreds of passes, so target 32 MB to 80 MB of values per partition to amortise task overhead.
MIN_PARTITION_CELLS = 4_000_000
MAX_PARTITION_CELLS = 10_000_000

# Folds are fitted concurrently; even a small cluster has about this many cores per fold.
_CORES_PER_FOLD = 2


class ClassCounts(NamedTuple):
    """The size of a training set and the number of defaults in it."""

    n_customers: int
    n_defaults: int

    @property
    def has_both_classes(self) -> bool:
        """Whether the training set contains both defaults and non-defaults."""
        return 0 < self.n_defaults < self.n_customers


def count_training_classes(
    df: DataFrame, folds: Sequence[int]
) -> dict[int, ClassCounts]:
    """Return the class counts of each fold's training set (the customers outside that fold)."""
    aggs = [
        expr(
            f"struct(count_if(fold <> {fold}), count_if(fold <> {fold} AND target = 1))"
        )
        for fold in folds
    ]
    return {
        fold: ClassCounts(*counts) for fold, counts in zip(folds, df.agg(*aggs).first())
    }


def get_training_partition_count(n_cells: int, n_cores: int) -> int:
    """Return a partition count for ``n_cells`` values that uses ``n_cores`` without undersized or oversized tasks."""
    parallelism = min(math.ceil(n_cells / MIN_PARTITION_CELLS), n_cores)
    return max(parallelism, math.ceil(n_cells / MAX_PARTITION_CELLS), 1)


def build_design_matrix(table: FeatureTable, n_customers: int) -> DataFrame:
    """Return ``fold``, ``label`` and a ``features`` vector for each customer.

    Partitioning and row order depend only on the data, not on the cluster, so that row sampling is reproducible.
    """
    n_partitions = get_training_partition_count(
        n_customers * len(table.types), _CORES_PER_FOLD
    )
    partitioned_df = table.rows.repartition(
        n_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    return partitioned_df.select(
        "fold",
        col("target").alias("label"),
        array_to_vector("values").alias("features"),
    )
