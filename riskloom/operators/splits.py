"""Seeded cross-validation folds and holdout sets with exact sizes.

Customers are ordered by a hash of the seed and their id, so the result is independent of row order and
partitioning. The input has one row per customer, with ``customer_id`` and ``target``.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
    xxhash64,
)

from riskloom.operators.ordering import running_totals
from riskloom.schema import N_FOLDS, SEED

_UNSTRATIFIED = -1


def get_labelled_customers(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labels of the customers that appear in ``df``."""
    return labels.join(df.select("customer_id").distinct(), "customer_id", "left_semi")


def _rank_randomly_within_strata(
    customers: DataFrame, stratum_col: str, seed: int
) -> DataFrame:
    """Add ``lot``, each customer's zero-based rank in a seeded random ordering of their stratum."""
    hashed_df = customers.withColumn("draw", xxhash64(lit(seed), "customer_id"))
    ranked_df = running_totals(
        hashed_df, [stratum_col], ["draw", "customer_id"], {"customers": lit(1)}
    )
    return ranked_df.select(*customers.columns, (col("cum_customers") - 1).alias("lot"))


def assign_stratified_folds(
    customers: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add each customer's validation ``fold``. Within a class, fold sizes differ by at most one."""
    # Assign the two classes round-robin in opposite directions, so that their remainders go to different folds.
    round_robin_fold = col("lot") % n_folds
    fold = when(col("target") == 1, round_robin_fold).otherwise(
        n_folds - 1 - round_robin_fold
    )
    return (
        _rank_randomly_within_strata(customers, "target", seed)
        .withColumn("fold", fold.cast("int"))
        .drop("lot")
    )


def add_holdout_flags(
    customers: DataFrame, fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add two holdout flags that each select ``fraction`` of the customers, rounded up.

    ``plain_holdout`` ignores the label. ``stratified_holdout`` preserves the class ratio as closely as
    rounding allows.
    """
    n_customers, n_defaults = customers.agg(
        count("*"), count_if(col("target") == 1)
    ).first()
    n_holdout = math.ceil(Fraction(str(fraction)) * n_customers)
    n_holdout_defaults = round(Fraction(n_holdout * n_defaults, max(n_customers, 1)))
    stratum = col("stratum")
    sample_size = (
        when(stratum == _UNSTRATIFIED, n_holdout)
        .when(stratum == 1, n_holdout_defaults)
        .otherwise(n_holdout - n_holdout_defaults)
    )
    exploded_df = customers.withColumn(
        "stratum", explode(array(lit(_UNSTRATIFIED), "target"))
    )
    is_holdout = col("lot") < sample_size
    return (
        _rank_randomly_within_strata(exploded_df, "stratum", seed)
        .groupBy(*customers.columns)
        .agg(
            bool_or(is_holdout & (stratum == _UNSTRATIFIED)).alias("plain_holdout"),
            bool_or(is_holdout & (stratum != _UNSTRATIFIED)).alias(
                "stratified_holdout"
            ),
        )
    )
