"""Dummy encoding: one 0/1 indicator for every level of a category except its lowest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if

from riskloom.functions.arrays import get_name_at, quote
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.history import (
    get_categorical_feature_names,
    build_history_catalogue,
    history_table,
)
from riskloom.panel import Panel
from riskloom.runtime import collect_small, create_local_dataframe

# Limit on total cardinality. Exceeding it suggests a continuous or ID column was declared categorical.
MAX_LEVELS = 10_000


@dataclass(frozen=True)
class DummyEncoding:
    """A fitted dummy encoding, holding the levels of each categorical column in ascending order."""

    levels: Mapping[str, tuple[int, ...]]

    @classmethod
    def fit(cls, table: FeatureTable) -> DummyEncoding:
        """Collect the distinct levels of each feature. Fit on train and test together for a consistent encoding."""
        levels_df = table.cells().filter("x IS NOT NULL").select("slot", "x").distinct()
        levels = {name: [] for name in table.names}
        for slot, level in collect_small(
            levels_df, "the list of levels", MAX_LEVELS
        ).itertuples(index=False):
            levels[table.names[slot]].append(int(level))
        return cls({name: tuple(sorted(values)) for name, values in levels.items()})

    @property
    def indicators(self) -> dict[str, tuple[str, int]]:
        """Mapping from indicator name to its source column and level."""
        return {
            f"{column}_{level}": (column, level)
            for column, levels in self.levels.items()
            for level in levels[1:]
        }

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame listing each indicator with its source feature and code."""
        rows = [
            (name, column, level) for name, (column, level) in self.indicators.items()
        ]
        return create_local_dataframe(
            spark, rows, "indicator string, feature string, code int"
        )

    def encoded_names(self, names: Sequence[str]) -> list[str]:
        """Return ``names`` with the categorical columns removed and the indicator names appended."""
        return [name for name in names if name not in self.levels] + list(
            self.indicators
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with their indicators. Missing or unseen codes encode as all zeros."""
        passthrough_columns = [
            quote(name) for name in df.columns if name not in self.levels
        ]
        indicator_exprs = [
            f"tinyint({quote(column)} <=> {level}) AS {quote(name)}"
            for name, (column, level) in self.indicators.items()
        ]
        return df.selectExpr(*passthrough_columns, *indicator_exprs)

    def apply_to_panel(self, panel: Panel) -> Panel:
        """Return the panel with its categorical features replaced by numeric indicators."""
        return Panel.of(
            self.apply(panel.statements), panel.keys, panel.date, panel.statement_id, ()
        )


def fit_statement_encoding(panel: Panel) -> DummyEncoding:
    """Fit a dummy encoding on the categorical statement columns."""
    return DummyEncoding.fit(
        FeatureTable.from_wide(panel.statements, panel.categorical, [])
    )


def fit_history_encoding(panel: Panel) -> DummyEncoding:
    """Fit a dummy encoding on each customer's first and last categorical codes."""
    return DummyEncoding.fit(
        history_table(panel, get_categorical_feature_names(panel.categorical))
    )


def get_encoded_history_names(panel: Panel) -> list[str]:
    """Return all history feature names, with indicators replacing the first and last categorical codes."""
    return fit_history_encoding(panel).encoded_names(
        list(build_history_catalogue(panel))
    )


def compare_split_encodings(panel: Panel) -> DataFrame:
    """Report whether each categorical code gets an indicator when fitting on train, on test and on both."""
    counts_df = (
        panel.cells(panel.categorical, "split")
        .filter("x IS NOT NULL")
        .groupBy("slot", col("x").cast("int").alias("code"))
        .agg(
            *(
                count_if(col("split") == split).alias(f"{split}_rows")
                for split in ("train", "test")
            )
        )
    )
    lower_codes_window = (
        Window.partitionBy("slot")
        .orderBy("code")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def has_indicator(row_count: Column) -> Column:
        return (row_count > 0) & (count_if(row_count > 0).over(lower_codes_window) > 0)

    return counts_df.select(
        get_name_at(panel.categorical).alias("feature"),
        "code",
        "train_rows",
        "test_rows",
        has_indicator(col("train_rows")).alias("in_train"),
        has_indicator(col("test_rows")).alias("in_test"),
        has_indicator(col("train_rows") + col("test_rows")).alias("in_joint"),
    ).withColumn("mismatch", col("in_train") != col("in_test"))
