"""Scalar arithmetic with explicit handling of zero, infinite and missing operands."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, exp, floor, lit, signum, try_divide, when


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def replace_infinity(value: Column, replacement: float | None) -> Column:
    """Replace positive and negative infinity with ``replacement``, leaving missing values unchanged."""
    return when(F.abs(value) == math.inf, lit(replacement)).otherwise(value)


def round_decimals(value: Column, decimals: int) -> Column:
    """Round half away from zero using double arithmetic, which is much faster than ``round``.

    Infinities, NaN and values too large to represent that many decimal places are returned unchanged.
    """
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    # Adding 0.0 normalizes -0.0 to 0.0.
    rounded = signum(value) * floor(scaled + 0.5) / scale + 0.0
    return when(scaled < 2.0**52, rounded).otherwise(value)


def percent(count: Column, total: Column, decimals: int) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half to even in decimal arithmetic."""
    percentage = try_divide(
        (count * 100).cast("decimal(18,0)"), total.cast("decimal(18,0)")
    )
    return bround(percentage, decimals).cast("double")


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
