"""Jobs that aggregate statements into one row of features per customer.

Statements are deduplicated and ordered by date and then by id within each customer. Both null and NaN are
treated as missing.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    trunc,
    xxhash64,
)

from riskloom.functions import history as formulas
from riskloom.functions.arithmetic import replace_infinity
from riskloom.functions.arrays import get_name_at, quote
from riskloom.functions.history import DEFAULT_HISTORY_CONFIG, FeatureFormula
from riskloom.operators import encoding
from riskloom.operators.columns import (
    for_each_split,
    group_names_by_prefix,
    nan_to_null,
    union_with_tag,
)
from riskloom.operators.history import (
    deduplicate_statements,
    build_long_history_table,
    build_history_catalogue,
    build_wide_history_table,
    history_table,
    compute_lagged_values,
    get_latest_statements,
)
from riskloom.operators.skew import join_lookup
from riskloom.runtime import materialize, map_concurrently
from riskloom.schema import FEATURE_FAMILIES, SPLITS, check_split
from riskloom.sources.feature_store import WIDE_TABLE_OPTIONS, FeatureStore
from riskloom.sources.inputs import Inputs
from riskloom.sources.store import TableStore
from riskloom.sources.upsert import UpsertTable

__all__ = [
    "build_feature_tables",
    "encode_feature_tables",
    "refresh_feature_table",
    "numeric_aggregates",
    "categorical_aggregates",
    "last_vs_first",
    "last_vs_stats",
    "last_diff",
    "lag_features",
    "period_means",
    "period_growth",
    "latest_statement",
    "shortlist_features",
    "dummy_encode_statements",
    "dummy_split_difference",
    "replace_infinite",
    "select_features_by_name",
]

# History features used by the compact scorecard.
SHORTLIST = (
    "b_1_last",
    "b_2_mean_last_6m",
    "b_3_last_last_sub_first",
    "b_4_last_last_sub_first",
    "b_7_mean_last_3m",
    "d_127_mean",
    "d_39_last",
    "d_41_last_last_sub_first",
    "d_42_min",
    "d_44_mean_last_6m",
    "p_2_last",
    "p_2_mean",
    "r_1_last",
    "r_1_mean_last_3m",
    "r_2_last",
    "r_3_mean",
    "s_3_max",
)

# Replacement value for infinite ratios, keyed by rule name.
INFINITY_RULES = {"zero": 0.0, "missing": None}

# Maximum number of customers per bucket in a refreshed table (about 250 MB).
BUCKET_CUSTOMERS = 8_000

# Change-detection column of a refreshed table: a hash of the statement ids each row was computed from.
STATEMENTS_DIGEST_COLUMN = "statements_digest"

# Features returned by a refresh, one of each kind, as a spot check of the merged table.
_REFRESH_SAMPLE_FEATURES = (
    "s_2_count",
    "b_38_nunique",
    "p_2_last",
    "p_2_mean",
    "p_2_median",
    "p_2_lag1",
    "b_2_mean_last_6m",
    "b_7_inc_6m_3m",
)


def _compute_numeric_features(
    spark: SparkSession, data_dir: str, block: Mapping[str, FeatureFormula]
) -> DataFrame:
    panel = Inputs(spark, data_dir).joint_panel()
    return build_long_history_table(panel, panel.numeric, block)


def numeric_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's mean, stddev, min, max, median and first and last non-null value per customer."""
    return _compute_numeric_features(spark, data_dir, formulas.numeric_aggregates())


def categorical_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first code, last code, distinct count and statement count per customer and categorical feature."""
    panel = Inputs(spark, data_dir).joint_panel()
    aggregates = formulas.categorical_aggregates() | {
        "count": formulas.statistic_formula("count", "bigint")
    }
    return build_long_history_table(
        panel, panel.categorical, aggregates
    ).withColumnRenamed("x_count", "s_2_count")


def last_vs_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference and ratio between the last and first non-null values per customer and numeric feature."""
    return _compute_numeric_features(
        spark, data_dir, formulas.baseline_comparison_formulas(["first"])
    )


def last_vs_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    baselines: Sequence[str] = ("mean", "std", "median", "min", "max"),
) -> DataFrame:
    """Compare the last non-null value of every numeric feature with the customer's own history statistics."""
    return _compute_numeric_features(
        spark, data_dir, formulas.baseline_comparison_formulas(baselines)
    )


def last_diff(spark: SparkSession, data_dir: str, *, lag: int = 1) -> DataFrame:
    """Compute each numeric feature's latest value minus its value ``lag`` statements earlier, per customer."""
    panel = Inputs(spark, data_dir).joint_panel()
    diff_col = (col("x_lag0") - col(f"x_lag{lag}")).cast("float").alias(f"x_diff{lag}")
    return compute_lagged_values(panel, panel.numeric, (0, lag)).select(
        *panel.keys, "feature", diff_col
    )


def lag_features(
    spark: SparkSession, data_dir: str, *, lags: Sequence[int] = formulas.LAGS
) -> DataFrame:
    """Return the value of every feature at the given lags from each customer's latest statement."""
    panel = Inputs(spark, data_dir).joint_panel()
    return compute_lagged_values(panel, panel.features, lags)


def period_means(
    spark: SparkSession, data_dir: str, *, periods: Sequence[int] = formulas.PERIODS
) -> DataFrame:
    """Average every numeric feature over each customer's most recent statements and over the preceding periods."""
    return _compute_numeric_features(spark, data_dir, formulas.period_means(periods))


def period_growth(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[int] = formulas.PERIODS,
    full_history: int = formulas.FULL_HISTORY_LENGTH,
) -> DataFrame:
    """Compute the relative growth of every numeric feature from earlier to recent periods, per customer."""
    return _compute_numeric_features(
        spark, data_dir, formulas.period_growth(periods, full_history)
    )


def latest_statement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each customer's latest statement in full, and return it unpivoted to one row per feature."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, out_dir)

    def write_latest_statements(split: str) -> DataFrame:
        panel = inputs.panel(split)
        latest_df = store.write(
            f"latest_statements/{split}", nan_to_null(get_latest_statements(panel))
        )
        long_df = panel.with_statements(latest_df).cells(
            panel.features, "customer_id", "statement_id", "s_2"
        )
        return long_df.select(
            "customer_id",
            get_name_at(panel.features).alias("feature"),
            "statement_id",
            "s_2",
            "x",
        )

    return for_each_split(spark, write_latest_statements)


def shortlist_features(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] = SHORTLIST
) -> DataFrame:
    """Build the labelled training table from the shortlisted history features."""
    inputs = Inputs(spark, data_dir)
    return build_wide_history_table(inputs.panel("train"), names, inputs.labels())


def build_feature_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    split: str | None = None,
    compression: str = FeatureStore.compression,
) -> DataFrame:
    """Write all history features for one or both splits as a wide table with one row per customer.

    Returns the stored values with one row per customer and source column.
    """
    splits = SPLITS if split is None else (check_split(split),)
    inputs = Inputs(spark, data_dir)
    feature_store = FeatureStore(TableStore.at(spark, out_dir), compression)
    periods_desc = sorted(DEFAULT_HISTORY_CONFIG.periods, reverse=True)
    output_formulas = (
        formulas.numeric_aggregates()
        | {"nunique": formulas.statistic_formula("nunique", "bigint")}
        | formulas.baseline_comparison_formulas()
        | formulas.difference_formulas()
        | formulas.lag_formulas()
        | formulas.period_means(periods_desc)
        | formulas.period_growth(periods_desc)
    )

    def build_split(name: str) -> DataFrame:
        panel = inputs.panel(name)
        feature_store.write(name, history_table(panel))
        table = feature_store.load(
            name,
            names=list(build_history_catalogue(panel)),
            ids=["customer_id", "s_2_count"],
        )
        df = table.by_column(
            panel.features,
            {suffix: formula.data_type for suffix, formula in output_formulas.items()},
        )
        return df.select(
            "customer_id",
            "feature",
            "s_2_count",
            *(f"x_{suffix}" for suffix in output_formulas),
        )

    return for_each_split(spark, build_split, splits)


def encode_feature_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both splits' history features with the first and last category codes dummy-encoded.

    Levels are fitted on train and test together, and the indicator names are written to ``features/indicators``.
    Returns the stored indicators with one row per customer and indicator.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, out_dir)
    joint_panel = inputs.joint_panel()
    encoder = encoding.fit_history_encoding(joint_panel)
    names = encoder.encoded_names(list(build_history_catalogue(joint_panel)))
    indicators = list(encoder.indicators)
    store.write("features/indicators", encoder.describe(spark))

    def encode_split(split: str) -> DataFrame:
        FeatureStore(store).write(
            split, history_table(inputs.panel(split), names), encoded=True
        )
        df = FeatureStore(store).load(split, encoded=True, names=indicators).cells()
        return df.select(
            "customer_id",
            get_name_at(indicators).alias("indicator"),
            col("x").cast("int").alias("flag"),
        )

    return for_each_split(spark, encode_split)


def _compute_statement_digests(statements: DataFrame) -> DataFrame:
    """Compute an order-independent hash of each customer's distinct statement ids."""
    distinct_ids_df = statements.select("customer_id", "statement_id").distinct()
    digest = xxhash64(count("*"), bit_xor(xxhash64("statement_id")))
    return distinct_ids_df.groupBy("customer_id").agg(
        digest.alias(STATEMENTS_DIGEST_COLUMN)
    )


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    split: str = "test",
    since: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Incrementally refresh the feature table, recomputing only the customers whose statements have changed.

    Each row stores a digest of its source statement ids, so late-arriving statements and skipped months are detected
    just like new data. If the table does not exist, it is first built from the statements dated before ``since``
    (default: the start of the latest month in the data). Only changed rows are written, and compaction runs once
    enough have accumulated or when ``compact`` is set. Returns each customer's merge action with a few sample features.
    """
    panel = Inputs(spark, data_dir).panel(split)
    statements_df = panel.statements
    store = TableStore.at(spark, out_dir).child(f"features/refreshed/{split}")
    table = UpsertTable(store, panel.keys, WIDE_TABLE_OPTIONS, BUCKET_CUSTOMERS)

    def upsert_features(statements: DataFrame, digests_df: DataFrame) -> None:
        features_df = build_wide_history_table(
            panel.with_statements(statements), customers=digests_df
        )
        table.upsert(table.next_version(), digests_df, lambda _: features_df)

    if table.next_version() == 0:
        cutoff_date = (
            since or statements_df.agg(trunc(F.max(panel.date), "month")).first()[0]
        )
        initial_df = statements_df.filter(
            col(panel.date) < lit(cutoff_date).cast("date")
        )
        upsert_features(initial_df, materialize(_compute_statement_digests(initial_df)))

    stored_digests_df = table.read().select(
        "customer_id", col(STATEMENTS_DIGEST_COLUMN).alias("known")
    )
    comparison_df = _compute_statement_digests(statements_df).join(
        stored_digests_df, "customer_id", "left"
    )
    changed_df = materialize(
        comparison_df.filter(~col(STATEMENTS_DIGEST_COLUMN).eqNullSafe(col("known")))
    )
    upsert_features(
        join_lookup(statements_df, changed_df, panel.keys, "left_semi"),
        changed_df.drop("known"),
    )
    if compact:
        table.compact()
    actions_df = changed_df.selectExpr(
        "customer_id", "IF(known IS NULL, 'inserted', 'updated') AS merge_action"
    )
    merged_df = table.read().select("customer_id", *_REFRESH_SAMPLE_FEATURES)
    return actions_df.join(merged_df, "customer_id", "right").fillna(
        "kept", "merge_action"
    )


def dummy_encode_statements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both splits' deduplicated statements with the categorical columns dummy-encoded.

    Returns the names of the indicators set to 1 for each stored statement.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, out_dir).child("encoded_statements")
    encoder = encoding.fit_statement_encoding(inputs.joint_panel())
    store.write("indicators", encoder.describe(spark))
    active_names = concat_ws(
        ",",
        *(
            expr(f"IF({quote(name)} = 1, '{name}', NULL)")
            for name in sorted(encoder.indicators)
        ),
    )

    def encode_split(split: str) -> DataFrame:
        encoded_df = store.write(
            split, encoder.apply(deduplicate_statements(inputs.panel(split)))
        )
        return encoded_df.select(
            "statement_id", "customer_id", active_names.alias("ones")
        )

    return for_each_split(spark, encode_split).withColumn(
        "n_indicators", lit(len(encoder.indicators))
    )


def dummy_split_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators that would differ between train and test if each were dummy-encoded separately."""
    return encoding.compare_split_encodings(Inputs(spark, data_dir).joint_panel())


def replace_infinite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the last-to-first ratios with infinite values replaced under each rule, and return summary statistics."""
    panel = Inputs(spark, data_dir).joint_panel()
    feature_store = FeatureStore(TableStore.at(spark, out_dir))
    ratios = history_table(
        panel, [f"{column}_last_last_div_first" for column in panel.numeric]
    ).checkpoint()

    def write_cleaned_ratios(rule: str) -> None:
        feature_store.write_table(
            f"ratios/{rule}", ratios.replace_infinite(INFINITY_RULES[rule]), ["split"]
        )

    map_concurrently(spark, write_cleaned_ratios, INFINITY_RULES)
    ratio_col = col("x")
    rule_stats = [
        struct(
            lit(rule).alias("rule_name"),
            count_if(ratio_col == math.inf).alias("n_positive_inf"),
            count_if(ratio_col == -math.inf).alias("n_negative_inf"),
            count_if(replace_infinity(ratio_col, replacement).isNull()).alias(
                "n_missing"
            ),
            avg(replace_infinity(ratio_col, replacement)).alias("mean_ratio"),
        )
        for rule, replacement in INFINITY_RULES.items()
    ]
    return (
        ratios.cells()
        .groupBy("split", "slot")
        .agg(array(*rule_stats).alias("effects"))
        .select("split", get_name_at(panel.numeric).alias("feature"), inline("effects"))
        .select(
            "rule_name",
            "split",
            "feature",
            "n_positive_inf",
            "n_negative_inf",
            "n_missing",
            "mean_ratio",
        )
    )


def select_features_by_name(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prefixes: Sequence[str] = tuple(f"{letter}_" for letter in FEATURE_FAMILIES),
    dropped_substrings: Sequence[str] = ("lag", "count"),
) -> DataFrame:
    """Write one table of selected features per split and name prefix, and count each feature's non-null values."""
    inputs = Inputs(spark, data_dir)
    feature_store = FeatureStore(TableStore.at(spark, out_dir))

    def write_prefix_tables(split: str) -> DataFrame:
        panel = inputs.panel(split)
        groups = group_names_by_prefix(
            build_history_catalogue(panel), prefixes, dropped_substrings
        )

        def write_group(prefix: str) -> DataFrame:
            table_name = f"features/by_prefix/{split}/{prefix}features"
            feature_store.write_table(table_name, history_table(panel, groups[prefix]))
            return feature_store.count_present(table_name, groups[prefix])

        counts_df = union_with_tag(
            dict(zip(groups, map_concurrently(spark, write_group, groups))), "prefix"
        )
        return counts_df.select("feature", "prefix", "n_present")

    return for_each_split(spark, write_prefix_tables)
