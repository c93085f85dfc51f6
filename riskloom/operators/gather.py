"""Group each customer's statements into arrays of bounded size and evaluate feature formulas on them.

A grouped row has the customer keys and ``statements``: an array of distinct (moment, values) pairs,
newest first, where ``values`` packs the source columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    desc,
    expr,
    flatten,
    inline,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from riskloom.functions.history import FeatureFormula, History
from riskloom.functions.vectorized import to_numpy_matrix, to_numpy_vector
from riskloom.operators.feature_table import (
    DeferredFeatures,
    FeatureTable,
    expand_feature_columns,
)
from riskloom.operators.skew import split_by_group_size
from riskloom.panel import Panel

# Maximum rows, including duplicates, collected into one customer's group: about 15 MB at 200 columns.
MAX_GATHERED_ROWS = 20_000

# Larger histories are salted into chunks of about this many rows.
PIECE_ROWS = 4_000


class Feature(NamedTuple):
    """A formula applied to one source column."""

    column: str
    formula: FeatureFormula


class GroupedHistories(NamedTuple):
    """Non-skewed histories with one row each (``whole``) and skewed ones in chunks (``pieces``, None if absent)."""

    whole: DataFrame
    pieces: DataFrame | None


def build_feature_grid(
    columns: Sequence[str], formulas: Mapping[str, FeatureFormula]
) -> dict[str, Feature]:
    """Build a feature named ``COLUMN_SUFFIX`` for every combination of column and formula."""
    return {
        f"{column}_{suffix}": Feature(column, formula)
        for column in columns
        for suffix, formula in formulas.items()
    }


def _collect_statements(rows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    # collect_set deduplicates before the shuffle, so duplicates take no extra space.
    collected = sort_array(collect_set(struct("moment", "values")), asc=False)
    deduplicated = expr(
        "filter(statements, (row, i) -> i = 0 OR row.moment <> statements[i - 1].moment)"
    )
    return (
        rows.groupBy(*group_keys)
        .agg(collected.alias("statements"))
        .withColumn("statements", deduplicated)
    )


def build_statement_columns(panel: Panel, columns: Sequence[str]) -> list[Column]:
    """Build expressions for a statement's ``moment`` and the packed ``values`` of its source columns."""
    return [panel.moment().alias("moment"), panel.packed(columns).alias("values")]


def group_histories(
    rows: DataFrame,
    keys: Sequence[str],
    statement_columns: Sequence[Column | str] = ("moment", "values"),
) -> GroupedHistories:
    """Group statements by customer in one shuffle. ``statement_columns`` provides ``moment`` and ``values``.

    Skewed customer keys, such as pooled accounts, are salted with a hash of ``moment``. Duplicates therefore
    go to the same chunk, and no statement appears in more than one chunk.
    """
    non_skewed_df, skewed_df = split_by_group_size(rows, keys, MAX_GATHERED_ROWS)
    histories_df = _collect_statements(
        non_skewed_df.select(*keys, *statement_columns), keys
    )
    if skewed_df is None:
        return GroupedHistories(histories_df, None)
    salt = pmod(xxhash64("moment"), ceil(col("group_rows") / PIECE_ROWS))
    salted_df = skewed_df.select(*keys, "group_rows", *statement_columns).withColumn(
        "piece", salt
    )
    return GroupedHistories(
        histories_df, _collect_statements(salted_df, [*keys, "piece"]).drop("piece")
    )


def merge_latest_statements(
    chunks_df: DataFrame, keys: Sequence[str], depth: int
) -> DataFrame:
    """Merge each customer's chunks into one grouped row containing the latest ``depth`` statements."""
    candidates_df = chunks_df.select(*keys, inline(F.slice("statements", 1, depth)))
    recency = row_number().over(Window.partitionBy(*keys).orderBy(desc("moment")))
    return _collect_statements(
        candidates_df.withColumn("recency", recency).filter(col("recency") <= depth),
        keys,
    )


def evaluate(
    histories_df: DataFrame,
    columns: Sequence[str],
    features: Mapping[str, Feature],
    statistics: Sequence[str] = (),
) -> FeatureTable:
    """Compute ``features`` for every grouped row, vectorized across the source columns.

    Each name in ``statistics`` refers to an array column holding that statistic for every source column.
    These precomputed values are used instead of computing the statistic from the row's statements.
    """
    source = DeferredFeatures(
        _flatten_statements(histories_df),
        ["statements", *statistics],
        _make_batch_evaluator(columns, features, statistics),
    )
    return FeatureTable.derived(source, _get_feature_types(features))


def evaluate_wide(
    histories_df: DataFrame,
    columns: Sequence[str],
    features: Mapping[str, Feature],
    statistics: Sequence[str] = (),
) -> DataFrame:
    """Return the same result as ``evaluate(...).wide()``, avoiding a JVM round trip for the packed arrays."""
    evaluate_batch = _make_batch_evaluator(columns, features, statistics)
    return expand_feature_columns(
        _flatten_statements(histories_df),
        ["statements", *statistics],
        _get_feature_types(features),
        evaluate_batch,
    )


def _flatten_statements(histories_df: DataFrame) -> DataFrame:
    return histories_df.withColumn("statements", flatten("statements.values"))


def _get_feature_types(features: Mapping[str, Feature]) -> dict[str, str]:
    return {name: feature.formula.data_type for name, feature in features.items()}


def _make_batch_evaluator(
    columns: Sequence[str], features: Mapping[str, Feature], statistics: Sequence[str]
) -> Callable[[pa.RecordBatch], np.ndarray]:
    n_columns = len(columns)
    n_features = len(features)
    column_slots = {column: slot for slot, column in enumerate(columns)}
    slots_by_formula = defaultdict(list)
    for slot, (column, formula) in enumerate(features.values()):
        slots_by_formula[formula].append((column_slots[column], slot))
    steps = [
        (formula.compute, *np.array(slot_pairs).T)
        for formula, slot_pairs in slots_by_formula.items()
    ]

    def evaluate_batch(batch: pa.RecordBatch) -> np.ndarray:
        statements = to_numpy_vector(batch["statements"].flatten()).reshape(
            -1, n_columns
        )
        lengths = to_numpy_vector(batch["statements"].value_lengths()) // n_columns
        offsets = np.cumsum(lengths) - lengths
        precomputed_stats = {name: to_numpy_matrix(batch[name]) for name in statistics}
        values = np.empty((batch.num_rows, n_features))
        for length in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == length)
            history = History(
                statements[offsets[row_indices, None] + np.arange(length)].astype(
                    np.float64
                ),
                {
                    name: matrix[row_indices]
                    for name, matrix in precomputed_stats.items()
                },
            )
            with np.errstate(all="ignore"):
                for formula, source_slots, output_slots in steps:
                    values[row_indices[:, None], output_slots] = formula(history)[
                        :, source_slots
                    ]
        return values

    return evaluate_batch
