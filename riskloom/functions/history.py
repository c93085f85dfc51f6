"""Feature definitions over customer statement histories.

A feature is a formula over a ``History`` that yields one value per customer and source column. Offsets are measured
in statements, not calendar months. The feature-group functions return formulas keyed by feature suffix.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from operator import attrgetter

import numpy as np

LAGS = (1, 2, 3, 6, 11)
PERIODS = (3, 6)
FULL_HISTORY_LENGTH = 13


def _nan_mean(values: np.ndarray) -> np.ndarray:
    not_nan = ~np.isnan(values)
    return np.where(not_nan, values, 0).sum(axis=1) / not_nan.sum(axis=1)


def _take_at_positions(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, positions[:, None], axis=1)[:, 0]


class History:
    """A batch of equal-length histories indexed by customer, statement (newest first) and column; NaN means missing.

    Statistics ignore missing values. If ``values`` is truncated to the most recent statements,
    ``statistics`` supplies precomputed aggregates over the entire history.
    """

    def __init__(
        self, values: np.ndarray, statistics: Mapping[str, np.ndarray] | None = None
    ):
        self.values = values
        self.length = values.shape[1]
        vars(self).update(statistics or {})

    def missing(self) -> np.ndarray:
        """Return NaN for every customer and column."""
        return np.full_like(self.values[:, 0], np.nan)

    def lag(self, lag: int) -> np.ndarray:
        """Return the values ``lag`` statements before the latest."""
        return self.values[:, lag] if lag < self.length else self.missing()

    def period_mean(self, lag: int, size: int) -> np.ndarray:
        """Return the mean of ``size`` statements going back from ``lag``, or NaN if the window is incomplete."""
        return (
            _nan_mean(self.values[:, lag : lag + size])
            if lag + size <= self.length
            else self.missing()
        )

    @cached_property
    def _known(self) -> np.ndarray:
        return ~np.isnan(self.values)

    @cached_property
    def _ascending(self) -> np.ndarray:
        return np.sort(self.values, axis=1)

    @cached_property
    def count(self) -> np.ndarray:
        """The number of statements."""
        return np.full_like(self.values[:, 0], self.length)

    @cached_property
    def present(self) -> np.ndarray:
        """The number of non-missing values."""
        return self._known.sum(axis=1)

    @cached_property
    def mean(self) -> np.ndarray:
        """The mean of the non-missing values."""
        return _nan_mean(self.values)

    @cached_property
    def squares(self) -> np.ndarray:
        """The sum of squared deviations from the mean, which is exactly 0 if all values are equal."""
        deviations = np.where(self._known, self.values - self.mean[:, None], 0)
        return np.where(
            self.min == self.max, 0, np.einsum("ijk,ijk->ik", deviations, deviations)
        )

    @cached_property
    def std(self) -> np.ndarray:
        """The sample standard deviation, or NaN with fewer than two non-missing values."""
        return np.where(
            self.present > 1, np.sqrt(self.squares / (self.present - 1)), np.nan
        )

    @cached_property
    def min(self) -> np.ndarray:
        """The minimum non-missing value."""
        return np.fmin.reduce(self.values, axis=1)

    @cached_property
    def max(self) -> np.ndarray:
        """The maximum non-missing value."""
        return np.fmax.reduce(self.values, axis=1)

    @cached_property
    def median(self) -> np.ndarray:
        """The median, averaging the two middle values when the count is even."""
        lower = _take_at_positions(self._ascending, (self.present - 1) // 2)
        return (lower + _take_at_positions(self._ascending, self.present // 2)) / 2

    @cached_property
    def nunique(self) -> np.ndarray:
        """The number of distinct non-missing values."""
        return (np.diff(self._ascending, axis=1) > 0).sum(axis=1) + (self.present > 0)

    @cached_property
    def first_lag(self) -> np.ndarray:
        """The lag of the earliest non-missing value."""
        return self.length - 1 - self._known[:, ::-1].argmax(axis=1)

    @cached_property
    def last_lag(self) -> np.ndarray:
        """The lag of the latest non-missing value."""
        return self._known.argmax(axis=1)

    @cached_property
    def first(self) -> np.ndarray:
        """The earliest non-missing value."""
        return _take_at_positions(self.values, self.first_lag)

    @cached_property
    def last(self) -> np.ndarray:
        """The latest non-missing value."""
        return _take_at_positions(self.values, self.last_lag)

    @cached_property
    def opening(self) -> np.ndarray:
        """The value on the earliest statement, even if it is missing."""
        return self.values[:, -1]


@dataclass(frozen=True, eq=False)
class FeatureFormula:
    """A feature's compute function, with the whole-history ``statistics`` and lookback ``depth`` it requires."""

    compute: Callable[[History], np.ndarray]
    statistics: tuple[str, ...] = ()
    depth: int = 0
    data_type: str = "double"


def signed_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise. x / 0 is infinity with the sign of x, even for negative zero, and 0 / 0 is NaN."""
    return numerator / (denominator + 0.0)


def relative_growth(recent: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Return (recent - base) / base using the signed base, or NaN if the base is 0."""
    return np.where(base == 0, np.nan, (recent - base) / base)


def statistic_formula(name: str, data_type: str = "double") -> FeatureFormula:
    """Build a formula that returns the named whole-history statistic."""
    return FeatureFormula(attrgetter(name), (name,), data_type=data_type)


def lag_formula(lag: int) -> FeatureFormula:
    """Build a formula for the value ``lag`` statements before the latest, even if it is missing."""
    return FeatureFormula(lambda history: history.lag(lag), depth=lag + 1)


def one_hot_formula(formula: FeatureFormula, level: int) -> FeatureFormula:
    """Build an indicator that is 1 if ``formula`` yields ``level``, and 0 for other categories or missing values."""
    return replace(
        formula,
        compute=lambda history: formula.compute(history) == level,
        data_type="int",
    )


def numeric_aggregates() -> dict[str, FeatureFormula]:
    """Build formulas for whole-history summary statistics and the first and last values."""
    return {
        name: statistic_formula(name)
        for name in ("mean", "std", "max", "min", "first", "last", "median")
    }


def categorical_aggregates() -> dict[str, FeatureFormula]:
    """Build formulas for the first category code, the last category code and the distinct count."""
    return {
        "first": statistic_formula("first", "int"),
        "last": statistic_formula("last", "int"),
        "nunique": statistic_formula("nunique", "bigint"),
    }


def baseline_comparison_formulas(
    baselines: Sequence[str] = ("first",)
) -> dict[str, FeatureFormula]:
    """Build formulas for the difference and ratio between the last non-missing value and each baseline statistic."""

    def build_formula(operation: Callable, baseline: str) -> FeatureFormula:
        return FeatureFormula(
            lambda history: operation(history.last, getattr(history, baseline)),
            ("last", baseline),
        )

    return {
        f"last_last_{name}_{baseline}": build_formula(operation, baseline)
        for baseline in baselines
        for name, operation in (("sub", np.subtract), ("div", signed_ratio))
    }


def difference_formulas(lag: int = 1) -> dict[str, FeatureFormula]:
    """Build the formula for the latest value minus the value ``lag`` statements earlier, as a 32-bit float."""

    def compute(history: History) -> np.ndarray:
        return (history.lag(0) - history.lag(lag)).astype(np.float32)

    return {f"diff{lag}": FeatureFormula(compute, depth=lag + 1, data_type="float")}


def lag_formulas(lags: Sequence[int] = LAGS) -> dict[str, FeatureFormula]:
    """Build a lag formula for each offset in ``lags``."""
    return {f"lag{lag}": lag_formula(lag) for lag in lags}


def period_means(periods: Sequence[int] = PERIODS) -> dict[str, FeatureFormula]:
    """Build mean formulas for the latest and preceding window of each size. Incomplete windows yield NaN."""

    def build_formula(lag: int, size: int) -> FeatureFormula:
        return FeatureFormula(
            lambda history: history.period_mean(lag, size), depth=lag + size
        )

    recent = {f"mean_last_{size}m": build_formula(0, size) for size in periods}
    return recent | {
        f"mean_{size}m_before_last_{size}m": build_formula(size, size)
        for size in periods
    }


def period_growth(
    periods: Sequence[int] = PERIODS, full_length: int = FULL_HISTORY_LENGTH
) -> dict[str, FeatureFormula]:
    """Build formulas for period-over-period growth and for growth from the start to the end of a full history."""
    min_period = min(periods)

    def compute_growth(history: History, base_lag: int, size: int) -> np.ndarray:
        return relative_growth(
            history.period_mean(0, size), history.period_mean(base_lag, size)
        )

    def build_formula(size: int) -> FeatureFormula:
        return FeatureFormula(
            lambda history: compute_growth(history, size, size), depth=2 * size
        )

    def compute_overall(history: History) -> np.ndarray:
        if history.length != full_length:
            return history.missing()
        return compute_growth(history, full_length - min_period, min_period)

    # Read one extra statement to distinguish a full history from a longer one.
    overall = {
        f"inc_last{min_period}m_first{min_period}m": FeatureFormula(
            compute_overall, depth=full_length + 1
        )
    }
    return {
        f"inc_{2 * size}m_{size}m": build_formula(size) for size in periods
    } | overall


@dataclass(frozen=True)
class HistoryFeatureConfig:
    """Configuration for a full set of history features."""

    lags: tuple[int, ...] = LAGS
    difference_lag: int = 1
    periods: tuple[int, ...] = PERIODS
    full_history: int = FULL_HISTORY_LENGTH
    baselines: tuple[str, ...] = ("first",)

    def numeric(self) -> dict[str, FeatureFormula]:
        """Return the feature formulas for a numeric column (22 by default)."""
        return (
            numeric_aggregates()
            | baseline_comparison_formulas(self.baselines)
            | difference_formulas(self.difference_lag)
            | lag_formulas(self.lags)
            | period_means(self.periods)
            | period_growth(self.periods, self.full_history)
        )

    def categorical(self) -> dict[str, FeatureFormula]:
        """Return the feature formulas for a categorical column (8 by default)."""
        return categorical_aggregates() | lag_formulas(self.lags)


DEFAULT_HISTORY_CONFIG = HistoryFeatureConfig()
