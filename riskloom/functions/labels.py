"""Class names and sampling weights for the binary default label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Non-defaulting customers were downsampled to 1 in 20 in the labels, so each has a weight of 20.
NON_DEFAULT_WEIGHT = 20


def class_weight(target_col: str = "target") -> Column:
    """Return the sampling weight: the number of real customers a labelled customer represents."""
    return when(col(target_col) == 0, NON_DEFAULT_WEIGHT).otherwise(1)


def label_name(target_col: str = "target") -> Column:
    """Map label 1 to 'Default' and 0 to 'Paid'."""
    return when(col(target_col) == 1, "Default").when(col(target_col) == 0, "Paid")
