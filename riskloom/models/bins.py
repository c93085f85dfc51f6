"""Apply a fitted bin table to feature values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    format_string,
    lit,
    size,
    when,
)

from riskloom.functions.arrays import get_name_at
from riskloom.functions.vectorized import to_list_array, to_numpy_matrix, map_columns
from riskloom.operators.binning import MISSING_BIN, UNKNOWN_BIN
from riskloom.operators.feature_table import FeatureTable
from riskloom.runtime import collect_small
from riskloom.schema import SchemaError

# Supported output fields, each with its fallbacks for a missing value and an unknown category code.
_FALLBACKS = {"woe": (0, 0), "event_rate": (0, 0), "bin_no": (MISSING_BIN, UNKNOWN_BIN)}
_FIRST_BIN_ROW = 2


def collect_bin_starts(bins: DataFrame, *keys: str) -> pd.DataFrame:
    """Collect a bin table with one row per interval or category code, where ``start`` is its lowest value."""
    is_code = size("levels") > 0
    lower_edge = when(col("bin_no") >= 0, coalesce("lower_edge", lit(-math.inf)))
    start = explode(
        when(is_code, col("levels").cast("array<double>")).otherwise(array(lower_edge))
    )
    starts = bins.select(
        *keys, "feature", is_code.alias("is_code"), start.alias("start"), *_FALLBACKS
    )
    return collect_small(starts, "the bin table")


def bin_label() -> Column:
    """Format a bin's category codes or interval edges as a label."""
    codes = format_string("{%s}", array_join(col("levels").cast("array<string>"), ", "))
    interval = format_string(
        "[%s, %s)",
        coalesce("lower_edge", lit(-math.inf)),
        coalesce("upper_edge", lit(math.inf)),
    )
    return when(size("levels") > 0, codes).otherwise(interval)


def gather_by_column(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return ``matrix[rows[i, j], j]`` for every i and j, using a single flat lookup for speed."""
    return matrix.T.ravel().take(rows + np.arange(matrix.shape[1]) * len(matrix))


@dataclass(frozen=True, eq=False)
class BinLookup:
    """Bin lookup tables for multiple features, stored as matrices with one column per feature.

    The first two rows are reserved for missing values and unknown codes; the rest are sorted by ascending bin start.
    """

    features: tuple[str, ...]
    code_columns: np.ndarray
    starts: np.ndarray
    outputs: Mapping[str, np.ndarray]

    @classmethod
    def of(
        cls, starts: pd.DataFrame, features: Sequence[str] | None = None
    ) -> BinLookup:
        """Build a lookup for ``features`` (all by default) from the result of ``collect_bin_starts``."""
        binned = set(starts["feature"])
        features = tuple(sorted(binned) if features is None else features)
        if unbinned := [name for name in features if name not in binned]:
            raise SchemaError(f"no bins for {', '.join(unbinned)}")
        entries = starts[
            starts["feature"].isin(features) & starts["start"].notna()
        ].sort_values("start")
        rows = entries.groupby("feature").cumcount().to_numpy() + _FIRST_BIN_ROW
        columns = pd.Index(features).get_indexer(entries["feature"])

        def build_matrix(field: str, fallbacks: tuple[float, float]) -> np.ndarray:
            matrix = np.full(
                (rows.max(initial=_FIRST_BIN_ROW) + 1, len(features)), np.nan
            )
            matrix[0], matrix[1] = fallbacks
            matrix[rows, columns] = entries[field]
            return matrix

        outputs = {
            field: build_matrix(field, fallbacks)
            for field, fallbacks in _FALLBACKS.items()
        }
        return cls(
            features,
            np.unique(columns[entries["is_code"]]),
            build_matrix("start", (np.nan, np.nan)),
            outputs,
        )

    @property
    def row_type(self) -> np.dtype:
        """The smallest dtype that can hold a row index, usually one byte."""
        return np.min_scalar_type(len(self.starts))

    def locate(self, values: np.ndarray) -> np.ndarray:
        """Return the lookup row index of each value; the columns of ``values`` correspond to ``features``."""
        is_present = ~np.isnan(values)
        rows = is_present.astype(self.row_type)
        for starts in self.starts[_FIRST_BIN_ROW:]:
            rows += values >= starts
        code_columns = self.code_columns
        is_known_code = (
            self.starts[rows[:, code_columns], code_columns] == values[:, code_columns]
        )
        rows[:, code_columns] = np.where(
            is_known_code, rows[:, code_columns], is_present[:, code_columns]
        )
        return rows

    def look_up(self, values: np.ndarray, output: str = "woe") -> np.ndarray:
        """Return the ``woe``, ``event_rate`` or ``bin_no`` of each value's bin."""
        return gather_by_column(self.outputs[output], self.locate(values))


def apply_bins(
    table: FeatureTable, lookup: BinLookup, output: str = "woe"
) -> FeatureTable:
    """Replace each binned feature with its bin's ``woe``, ``event_rate`` or ``bin_no``, as ``{feature}_{output}``."""
    columns = np.array(table.slots(lookup.features), dtype=int)

    def transform_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            to_list_array(
                lookup.look_up(
                    to_numpy_matrix(batch["values"]).take(columns, axis=1), output
                )
            )
        ]

    binned_df = map_columns(
        table.rows, ["values"], "values array<double>", transform_batch
    )
    data_type = "int" if output == "bin_no" else "double"
    return FeatureTable(
        binned_df, {f"{name}_{output}": data_type for name in lookup.features}
    )


def assign_bin_numbers(table: FeatureTable, lookup: BinLookup) -> DataFrame:
    """Return one row per input row and binned ``feature``, with the ``bin_no`` that its value falls in."""
    cells = apply_bins(table, lookup, "bin_no").cells()
    return cells.select(
        *table.ids,
        get_name_at(lookup.features).alias("feature"),
        col("x").cast("int").alias("bin_no"),
    )
