"""Scorecards: logistic models on the weights of evidence of binned features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.models.bins import BinLookup, collect_bin_starts
from riskloom.runtime import collect_small, create_local_dataframe

ALGORITHM = "logistic"
INTERCEPT = "intercept"


@dataclass(frozen=True, eq=False)
class Scorecard:
    """One fold's bins and coefficients."""

    fold: int
    bins: BinLookup
    coefficients: np.ndarray
    intercept: float
    algorithm: str = ALGORITHM

    @classmethod
    def of(cls, fold: int, bins: BinLookup, params: np.ndarray) -> Scorecard:
        """Build a scorecard from a fitted parameter vector with the intercept first."""
        return cls(fold, bins, params[1:], float(params[0]))

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in coefficient order."""
        return self.bins.features

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds of default for each row."""
        # Unlike a matrix product, this sums every row in the same order, so identical rows get identical scores.
        return self.intercept + (self.bins.look_up(values) * self.coefficients).sum(
            axis=1
        )


def build_fold_lookups(
    bins: DataFrame, features_by_fold: Mapping[int, Sequence[str]]
) -> dict[int, BinLookup]:
    """Build a bin lookup for each fold's features. Bins without a ``fold`` column are shared by all folds."""
    has_fold = "fold" in bins.columns
    bin_starts = (
        collect_bin_starts(bins, "fold") if has_fold else collect_bin_starts(bins)
    )
    return {
        fold: BinLookup.of(
            bin_starts[bin_starts["fold"] == fold] if has_fold else bin_starts, names
        )
        for fold, names in features_by_fold.items()
    }


def load_scorecards(bins: DataFrame, coefficients: DataFrame) -> list[Scorecard]:
    """Load one scorecard per fold. Raises ``SchemaError`` if a feature has a coefficient but no bins."""
    rows = collect_small(
        coefficients.select("fold", "feature", "coefficient"),
        "the table of coefficients",
    )
    terms = {
        int(fold): group.set_index("feature")["coefficient"].sort_index()
        for fold, group in rows.groupby("fold")
    }
    slopes = {
        fold: series.drop(INTERCEPT, errors="ignore") for fold, series in terms.items()
    }
    lookups = build_fold_lookups(
        bins, {fold: series.index for fold, series in slopes.items()}
    )
    return [
        Scorecard(
            fold,
            lookups[fold],
            slopes[fold].to_numpy(),
            float(terms[fold].get(INTERCEPT, 0.0)),
        )
        for fold in terms
    ]


def build_coefficient_table(
    spark: SparkSession, scorecards: Iterable[Scorecard]
) -> DataFrame:
    """Return the scorecards' coefficients as (fold, feature, coefficient) rows, including intercepts."""
    rows = [
        (scorecard.fold, name, float(value))
        for scorecard in scorecards
        for name, value in zip(
            (INTERCEPT, *scorecard.features),
            (scorecard.intercept, *scorecard.coefficients),
        )
    ]
    return create_local_dataframe(
        spark, rows, "fold int, feature string, coefficient double"
    )
