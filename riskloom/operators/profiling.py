"""Data profiling for a panel: sizes, class balance, history lengths, missing values and value ranges.

Where possible, statements are aggregated per customer before being joined to the labels, so a customer with
many statements does not skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lead,
    lit,
    posexplode_outer,
    row_number,
    weekday,
    when,
    year,
)

from riskloom.functions.arithmetic import percent
from riskloom.functions.arrays import missing_count, missing_flags, get_name_at
from riskloom.functions.history import statistic_formula
from riskloom.functions.labels import class_weight, label_name
from riskloom.operators.columns import union_with_tag
from riskloom.operators.history import build_long_history_table
from riskloom.operators.skew import join_lookup
from riskloom.panel import Panel
from riskloom.schema import FEATURE_FAMILIES


def _window_sum(column: Column | str, *group_cols: str) -> Column:
    """Sum ``column`` over a window. Intended for small, already aggregated tables."""
    return F.sum(column).over(Window.partitionBy(*group_cols))


def _join_labels(customer_df: DataFrame, panel: Panel, labels: DataFrame) -> DataFrame:
    return customer_df.join(labels, list(panel.keys))


def build_labelled_panel(panel: Panel, labels: DataFrame) -> Panel:
    """Join ``target`` onto the statements, keeping only labelled customers."""
    return panel.with_statements(join_lookup(panel.statements, labels, panel.keys))


def describe_labels(panel: Panel, labels: DataFrame) -> DataFrame:
    """Return each labelled statement row with its class, class name, sampling weight and missing value count."""
    id_cols = [panel.statement_id, *panel.keys, panel.date]
    missing_df = panel.statements.select(
        *id_cols, missing_count(panel.statements, panel.features).alias("n_missing")
    )
    return join_lookup(missing_df, labels, panel.keys).select(
        *id_cols,
        "target",
        label_name().alias("label_name"),
        class_weight().alias("weight"),
        "n_missing",
    )


def overview(panel: Panel) -> DataFrame:
    """Return one row with the panel's row, column and customer counts and its date range."""
    customers = panel.statements.groupBy(*panel.keys).agg(
        count("*").alias("n_rows"),
        F.min(panel.date).alias("first_date"),
        F.max(panel.date).alias("last_date"),
    )
    return customers.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        lit(len(panel.statements.columns)).alias("n_columns"),
        count("*").alias("n_customers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def count_missing(
    flagged_df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_missing`` and ``n_rows`` per group and ``feature`` from a ``flags`` array matching ``columns``."""
    return (
        flagged_df.select(
            *group_cols, posexplode_outer("flags").alias("slot", "is_missing")
        )
        .groupBy(*group_cols, "slot")
        .agg(count("*").alias("n_rows"), count_if("is_missing").alias("n_missing"))
        .withColumn("feature", get_name_at(columns))
    )


def flag_missing(panel: Panel) -> Panel:
    """Project the panel to its ids, date and a ``flags`` array marking the missing features."""
    flags = missing_flags(panel.statements, panel.features).alias("flags")
    return panel.with_statements(
        panel.statements.select(*panel.keys, panel.statement_id, panel.date, flags)
    )


def column_catalogue(panel: Panel) -> DataFrame:
    """Return each column's role, family, data type and counts of present and missing values."""
    df = panel.statements
    columns = panel.statements.columns
    families = [
        FEATURE_FAMILIES.get(name[0]) if name in panel.features else None
        for name in columns
    ]
    return count_missing(
        df.select(missing_flags(df, columns).alias("flags")), columns
    ).select(
        col("feature").alias("column_name"),
        get_name_at(map(panel.role, columns)).alias("column_role"),
        get_name_at(families).alias("family"),
        get_name_at(data_type for _, data_type in df.dtypes).alias("data_type"),
        (col("n_rows") - col("n_missing")).alias("n_present"),
        "n_missing",
    )


def target_distribution(panel: Panel, labels: DataFrame) -> DataFrame:
    """Compute each class's share of statement rows, and of customers after correcting for non-defaulter sampling."""
    class_counts = (
        _join_labels(panel.statements.groupBy(*panel.keys).count(), panel, labels)
        .groupBy("target")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_customers"))
    )
    weighted_count = col("n_customers") * class_weight()
    return class_counts.select(
        "target",
        label_name().alias("label_name"),
        "n_rows",
        (col("n_rows") / _window_sum("n_rows")).alias("row_share"),
        percent(col("n_rows"), _window_sum("n_rows"), 2).alias("row_percent"),
        "n_customers",
        (weighted_count / _window_sum(weighted_count)).alias("population_share"),
    )


def target_by_date(panel: Panel, labels: DataFrame) -> DataFrame:
    """Count statement rows per date and class."""
    labelled_df = _join_labels(
        panel.statements.groupBy(*panel.keys, panel.date).count(), panel, labels
    )
    counts = labelled_df.groupBy(panel.date, "target").agg(
        F.sum("count").alias("n_rows")
    )
    return counts.select(
        panel.date, "target", label_name().alias("label_name"), "n_rows"
    )


def customers_by_date(panel: Panel, labels: DataFrame) -> DataFrame:
    """Count labelled customers per statement date and add the day of week (Monday = 1)."""
    labelled_df = _join_labels(
        panel.statements.select(*panel.keys, panel.date).distinct(), panel, labels
    )
    counts = labelled_df.groupBy(panel.date).agg(count("*").alias("n_customers"))
    return counts.select(
        panel.date, (weekday(panel.date) + 1).alias("day_of_week"), "n_customers"
    )


def history_lengths(panel: Panel, labels: DataFrame) -> DataFrame:
    """Count labelled customers by number of distinct statement dates."""
    lengths = panel.statements.groupBy(*panel.keys).agg(
        count_distinct(panel.date).alias("n_dates")
    )
    counts = (
        _join_labels(lengths, panel, labels)
        .groupBy("n_dates")
        .agg(count("*").alias("n_customers"))
    )
    return counts.withColumn(
        "customer_share", col("n_customers") / _window_sum("n_customers")
    )


def presence_by_target(panel: Panel, labels: DataFrame) -> DataFrame:
    """Count labelled customers by class and number of distinct statements."""
    statement_counts = panel.statements.groupBy(*panel.keys).agg(
        count_distinct(panel.statement_id).alias("presence")
    )
    labelled_df = _join_labels(statement_counts, panel, labels)
    counts = labelled_df.groupBy("presence", "target").agg(
        count("*").alias("n_customers")
    )
    return counts.withColumn(
        "percent_of_all", 100 * col("n_customers") / _window_sum("n_customers")
    )


def summarize_history_types(panel: Panel, labels: DataFrame) -> DataFrame:
    """Compute default rates by history type: full, with gaps, late entry, early exit, or both late and early."""
    month = year(panel.date) * 12 + F.month(panel.date)
    first_month, last_month = map(
        lit, panel.statements.agg(F.min(month), F.max(month)).first()
    )
    customers = panel.statements.groupBy(*panel.keys).agg(
        count_distinct(month).alias("months"),
        (F.min(month) == first_month).alias("at_opening"),
        (F.max(month) == last_month).alias("at_closing"),
    )
    history_type = (
        when(col("months") == last_month - first_month + 1, "full")
        .when(col("at_opening") & col("at_closing"), "gaps")
        .when(col("at_closing"), "late_entry")
        .when(col("at_opening"), "early_exit")
        .otherwise("late_and_early")
    )
    return (
        _join_labels(customers, panel, labels)
        .groupBy(history_type.alias("history_kind"))
        .agg(
            count("*").alias("n_customers"),
            F.sum("target").alias("n_defaults"),
            avg("target").alias("default_rate"),
            avg("months").alias("mean_months"),
        )
    )


def single_statement_customers(panel: Panel) -> DataFrame:
    """Return the customers that have exactly one statement, with its id and date."""
    customers = panel.statements.groupBy(*panel.keys).agg(
        F.min(panel.statement_id).alias(panel.statement_id),
        F.min(panel.date).alias(panel.date),
        F.max(panel.statement_id).alias("highest_id"),
    )
    return customers.filter(col(panel.statement_id) == col("highest_id")).drop(
        "highest_id"
    )


def compare_missing(train: Panel, labels: DataFrame, test: Panel) -> DataFrame:
    """Rank features by missing count in the labelled train rows and in test, and compare their missing rates."""
    flagged_panels = {
        "train": build_labelled_panel(flag_missing(train), labels),
        "test": flag_missing(test),
    }
    counts = {
        split: count_missing(panel.statements, panel.features)
        for split, panel in flagged_panels.items()
    }
    missing_pct = 100 * col("n_missing") / col("n_rows")
    feature_window = Window.partitionBy("feature").orderBy("split")
    other_split_pct = coalesce(
        lag(missing_pct).over(feature_window), lead(missing_pct).over(feature_window)
    )
    rank_window = Window.partitionBy("split").orderBy(desc("n_missing"), "feature")
    return union_with_tag(counts, "split").select(
        "split",
        "feature",
        "n_missing",
        missing_pct.alias("missing_percent"),
        (col("n_missing") > 0).alias("has_missing"),
        row_number().over(rank_window).alias("missing_rank"),
        (missing_pct - other_split_pct).alias("gap_percent"),
    )


def missing_patterns(panel: Panel, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count customers per feature by missingness pattern: never, always, first statement only, or scattered."""
    formulas = {
        name: statistic_formula(name) for name in ("count", "present", "opening")
    }
    n_missing = col("x_count") - col("x_present")
    pattern = (
        when(n_missing == 0, "never")
        .when(col("x_present") == 0, "always")
        .when((n_missing == 1) & col("x_opening").isNull(), "first_only")
        .otherwise("scattered")
    )
    pattern_names = ("never", "always", "first_only", "scattered")
    return (
        build_long_history_table(panel, panel.features, formulas)
        .groupBy(*group_cols, "feature")
        .agg(*(count_if(pattern == name).alias(f"n_{name}") for name in pattern_names))
    )


def compute_category_shares(panel: Panel, labels: DataFrame) -> DataFrame:
    """Compute each categorical level's share of statement rows per feature and class, treating missing as a level."""
    long_df = build_labelled_panel(panel, labels).cells(panel.categorical, "target")
    counts = long_df.groupBy(
        "slot", "target", col("x").cast("bigint").alias("code")
    ).count()
    return counts.select(
        get_name_at(panel.categorical).alias("feature"),
        "target",
        coalesce(col("code").cast("string"), lit("missing")).alias("level_name"),
        col("count").alias("n_rows"),
        (col("count") / _window_sum("count", "slot", "target")).alias("level_share"),
    )
