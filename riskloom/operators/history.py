"""Reduce each customer's statements to one row: their history features, or their latest statement."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    lit,
    sequence,
    trunc,
    when,
)

from riskloom.functions.arrays import get_name_at, unpack_element
from riskloom.functions.history import (
    DEFAULT_HISTORY_CONFIG,
    FeatureFormula,
    HistoryFeatureConfig,
    one_hot_formula,
    statistic_formula,
    lag_formula,
)
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.gather import (
    Feature,
    evaluate,
    evaluate_wide,
    build_feature_grid,
    group_histories,
    merge_latest_statements,
    build_statement_columns,
)
from riskloom.operators.skew import split_by_key_uniqueness
from riskloom.operators.summaries import (
    merge_summaries,
    compute_order_statistics,
    build_statistic_arrays,
    summarize_chunks,
)
from riskloom.panel import Panel
from riskloom.runtime import checkpoint, collect_small
from riskloom.schema import CATEGORICAL_FEATURES, SchemaError

# Exceeding this many distinct months indicates invalid dates.
MAX_MONTHS = 1_200

_INDICATOR_PATTERN = re.compile(r"(?P<code>.+)_(?P<level>-?[0-9]+)")


def deduplicate_statements(panel: Panel) -> DataFrame:
    """Return one row per statement ID. Only potential duplicates are shuffled, after map-side deduplication."""
    unique_df, potential_duplicates_df = split_by_key_uniqueness(
        panel.statements, [panel.statement_id]
    )
    row_number = F.row_number().over(
        Window.partitionBy(panel.statement_id, *panel.keys).orderBy(panel.date)
    )
    return unique_df.union(
        potential_duplicates_df.withColumn("copy", row_number)
        .filter("copy = 1")
        .drop("copy")
    )


def get_latest_statements(panel: Panel) -> DataFrame:
    """Return each customer's full latest statement. Each task keeps one row per customer before the shuffle."""
    recency_window = Window.partitionBy(*panel.keys).orderBy(
        desc(panel.date), desc(panel.statement_id)
    )
    ranked_df = panel.statements.withColumn(
        "recency", F.row_number().over(recency_window)
    )
    return ranked_df.filter("recency = 1").drop("recency")


def build_history_catalogue(
    panel: Panel, recipe: HistoryFeatureConfig = DEFAULT_HISTORY_CONFIG
) -> dict[str, Feature]:
    """Return all history features keyed by name: the statement count, then each column's features."""
    return (
        {
            f"{panel.date}_count": Feature(
                panel.features[0], statistic_formula("count", "bigint")
            )
        }
        | build_feature_grid(panel.numeric, recipe.numeric())
        | build_feature_grid(panel.categorical, recipe.categorical())
    )


def get_categorical_feature_names(
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> list[str]:
    """Return the names of the categorical history features: each column's first and last code."""
    return [
        f"{column}_{suffix}" for column in categorical for suffix in ("first", "last")
    ]


def is_indicator(name: str) -> bool:
    """Return whether ``name`` is an indicator for one level of a first or last code, such as ``b_38_last_2``."""
    match = _INDICATOR_PATTERN.fullmatch(name)
    return match is not None and match["code"] in get_categorical_feature_names()


def resolve_features(
    panel: Panel,
    names: Iterable[str],
    recipe: HistoryFeatureConfig = DEFAULT_HISTORY_CONFIG,
) -> dict[str, Feature]:
    """Resolve each name to a feature definition, raising ``SchemaError`` for unknown names.

    Accepts history features, raw column names (resolved to their value on the latest statement), and
    categorical indicators such as ``b_38_first_2`` or, for the latest statement, ``b_38_2``.
    """
    latest_formula = lag_formula(0)
    catalogue = build_history_catalogue(panel, recipe) | {
        column: Feature(column, latest_formula) for column in panel.features
    }
    categorical_names = {
        *get_categorical_feature_names(panel.categorical),
        *panel.categorical,
    }
    features, unknown_names = {}, []
    for name in names:
        indicator_match = _INDICATOR_PATTERN.fullmatch(name)
        if name in catalogue:
            features[name] = catalogue[name]
        elif indicator_match and indicator_match["code"] in categorical_names:
            column, code_formula = catalogue[indicator_match["code"]]
            features[name] = Feature(
                column, one_hot_formula(code_formula, int(indicator_match["level"]))
            )
        else:
            unknown_names.append(name)
    if unknown_names:
        raise SchemaError(
            f"cannot derive from the statements: {', '.join(unknown_names)}"
        )
    return features


def _condense_skewed_histories(
    chunks_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    statistics: Sequence[str],
    depth: int,
) -> DataFrame:
    """Reduce each skewed history to its latest statements and its full-history statistics."""
    if not statistics:
        return merge_latest_statements(chunks_df, keys, depth)
    chunks_df = checkpoint(chunks_df)
    summaries_df = merge_summaries(summarize_chunks(chunks_df, keys, columns), keys)
    if {"median", "nunique"} & set(statistics):
        summaries_df = summaries_df.join(
            compute_order_statistics(chunks_df, keys).hint("merge"),
            [*keys, "slot"],
            "left",
        )
    statistics_df = build_statistic_arrays(summaries_df, keys, statistics)
    return merge_latest_statements(chunks_df, keys, depth).join(
        statistics_df.hint("merge"), list(keys)
    )


def _filter_to_customers(
    df: DataFrame, customers: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Inner join to ``customers``, if given. Reuses the partitioning of ``df``, so only ``customers`` is shuffled."""
    return df if customers is None else df.join(customers, list(keys))


def _explode_monthly_snapshots(
    histories_df: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Explode each grouped row into month-end snapshots of its statements, omitting empty snapshots."""
    snapshots_df = histories_df.withColumn(
        "month_start", explode(lit(list(months)).cast("array<date>"))
    )
    snapshots_df = snapshots_df.withColumn(
        "until", Panel.first_moment("add_months(month_start, 1)")
    )
    statements_to_date = expr(
        "filter(statements, statement -> statement.moment < until)"
    )
    return (
        snapshots_df.filter("element_at(statements, -1).moment < until")
        .withColumn("statements", statements_to_date)
        .drop("until")
    )


def _prepare_evaluation_args(
    panel: Panel,
    features: Mapping[str, Feature],
    customers: DataFrame | None,
    months: Sequence[date] | None = None,
) -> list[tuple]:
    """Build the ``evaluate`` arguments for the non-skewed histories and, if present, the skewed ones."""
    required_columns = {feature.column for feature in features.values()}
    keys = panel.keys
    columns = [
        column for column in panel.features if column in required_columns
    ] or panel.features[:1]
    histories_df, chunks_df = group_histories(
        panel.statements, keys, build_statement_columns(panel, columns)
    )
    histories_df = _filter_to_customers(histories_df, customers, keys)
    evaluation_args = [
        (
            (
                histories_df
                if months is None
                else _explode_monthly_snapshots(histories_df, months)
            ),
            columns,
            features,
        )
    ]
    if chunks_df is not None:
        if months is not None:
            chunks_df = _explode_monthly_snapshots(chunks_df, months)
            keys = (*keys, "month_start")
        formulas = {feature.formula for feature in features.values()}
        statistics = sorted(
            {name for formula in formulas for name in formula.statistics}
        )
        depth = max([1, *(formula.depth for formula in formulas)])
        condensed_df = _filter_to_customers(
            _condense_skewed_histories(chunks_df, keys, columns, statistics, depth),
            customers,
            panel.keys,
        )
        evaluation_args.append((condensed_df, columns, features, statistics))
    return evaluation_args


def _compute_feature_table(
    panel: Panel,
    features: Mapping[str, Feature],
    customers: DataFrame | None,
    months: Sequence[date] | None = None,
) -> FeatureTable:
    tables = [
        evaluate(*args)
        for args in _prepare_evaluation_args(panel, features, customers, months)
    ]
    return reduce(FeatureTable.union, tables)


def history_table(
    panel: Panel,
    names: Iterable[str] | None = None,
    customers: DataFrame | None = None,
    recipe: HistoryFeatureConfig = DEFAULT_HISTORY_CONFIG,
) -> FeatureTable:
    """Compute the named history features and indicators per customer, or all history features by default.

    Only the statement columns required by ``names`` are read. If ``customers`` is given, the result is
    restricted to those customers and includes that DataFrame's other columns, such as a label.
    """
    features = (
        build_history_catalogue(panel, recipe)
        if names is None
        else resolve_features(panel, names, recipe)
    )
    return _compute_feature_table(panel, features, customers)


def build_wide_history_table(
    panel: Panel, names: Iterable[str] | None = None, customers: DataFrame | None = None
) -> DataFrame:
    """Compute ``history_table`` in a single pass as a wide DataFrame with one typed column per feature."""
    features = (
        build_history_catalogue(panel)
        if names is None
        else resolve_features(panel, names)
    )
    wide_dfs = (
        evaluate_wide(*args)
        for args in _prepare_evaluation_args(panel, features, customers)
    )
    return reduce(DataFrame.unionByName, wide_dfs)


def build_monthly_history_table(
    panel: Panel, names: Iterable[str], customers: DataFrame | None = None
) -> FeatureTable:
    """Compute ``history_table`` as of the end of every month (``month_start``) that has any statement.

    Each customer has a row for every such month from their first statement onward. Statements are shuffled
    once, and the monthly cutoffs are applied after grouping.
    """
    months = panel.statements.select(
        trunc(panel.date, "month").alias("month")
    ).distinct()
    months = sorted(collect_small(months, "the list of months", MAX_MONTHS)["month"])
    return _compute_feature_table(
        panel, resolve_features(panel, names), customers, months
    )


def compute_lagged_values(
    panel: Panel, columns: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Return one row per customer and column (``feature``), with the value K statements before the latest as ``x_lagK``.

    Each task emits only a customer's latest statements, so even pooled accounts need no skew handling.
    """
    packed_df = panel.statements.select(
        *panel.keys,
        panel.date,
        panel.statement_id,
        panel.packed(columns).alias("values"),
    )
    recency_window = Window.partitionBy(*panel.keys).orderBy(
        desc(panel.date), desc(panel.statement_id)
    )
    recent_df = packed_df.withColumn(
        "recency", dense_rank().over(recency_window)
    ).filter(col("recency") <= max(lags) + 1)
    lag_exprs = {
        f"x_lag{lag}": when(col("recency") == lag + 1, col("values")) for lag in lags
    }
    lagged_df = recent_df.groupBy(*panel.keys).agg(
        *(first(lag_exprs[name], ignorenulls=True).alias(name) for name in lag_exprs)
    )
    return lagged_df.withColumn(
        "slot", explode(sequence(lit(0), lit(len(columns) - 1)))
    ).select(
        *panel.keys,
        get_name_at(columns).alias("feature"),
        *(unpack_element(col(name)[col("slot")]).alias(name) for name in lag_exprs),
    )


def build_long_history_table(
    panel: Panel, columns: Sequence[str], formulas: Mapping[str, FeatureFormula]
) -> DataFrame:
    """Return one row per customer and source column (``feature``), with an ``x_SUFFIX`` column per formula."""
    table = _compute_feature_table(
        panel, build_feature_grid(columns, formulas), customers=None
    )
    types = {suffix: formula.data_type for suffix, formula in formulas.items()}
    return table.by_column(columns, types).drop("slot")


def latest_table(
    panel: Panel, names: Sequence[str] | None = None, customers: DataFrame | None = None
) -> FeatureTable:
    """Return the named features (all by default) from each customer's latest statement."""
    names = panel.features if names is None else names
    unknown_names = [name for name in names if name not in panel.features]
    if unknown_names:
        raise SchemaError(f"the statements lack {', '.join(unknown_names)}")
    table = FeatureTable.from_wide(
        panel.statements, names, [*panel.keys, panel.date, panel.statement_id]
    )
    latest_df = get_latest_statements(panel.with_statements(table.rows)).drop(
        panel.date, panel.statement_id
    )
    return table.with_rows(_filter_to_customers(latest_df, customers, panel.keys))
