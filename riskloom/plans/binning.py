"""Jobs that fit or apply bins and compute the information value (IV) of features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, lit, when

from riskloom.functions.arrays import get_name_at
from riskloom.models.bins import (
    BinLookup,
    apply_bins,
    bin_label,
    assign_bin_numbers,
    collect_bin_starts,
)
from riskloom.operators import binning
from riskloom.operators.binning import (
    BIN_STAT_COLUMNS,
    MIN_INFORMATION_VALUE,
    MISSING_BIN,
    PrebinningRule,
)
from riskloom.operators.columns import for_each_split
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.history import (
    get_categorical_feature_names,
    history_table,
    latest_table,
)
from riskloom.operators.skew import join_lookup
from riskloom.runtime import materialize
from riskloom.sources.feature_store import FeatureStore
from riskloom.sources.history_features import get_history_features
from riskloom.sources.inputs import Inputs
from riskloom.sources.store import TableStore

__all__ = [
    "quantile_binning_table",
    "bin_numeric",
    "optimal_bin_trends",
    "bin_categorical",
    "saved_binning_table",
    "woe_transform",
    "bin_transform",
    "select_by_iv",
    "information_value",
]

_INTERVAL_COLUMNS = ("feature", "bin_no", "lower_edge", "upper_edge", *BIN_STAT_COLUMNS)


def _load_latest_numeric_features(spark: SparkSession, data_dir: str) -> FeatureTable:
    inputs = Inputs(spark, data_dir)
    panel = inputs.panel("train")
    return latest_table(panel, panel.numeric, inputs.labels()).checkpoint()


def quantile_binning_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rate, WoE and IV for up to 20 equal-frequency bins of each numeric feature's latest value."""
    fine_bins = binning.compute_fine_bins(
        _load_latest_numeric_features(spark, data_dir)
    )
    return binning.build_bin_table(binning.number_fine_bins(fine_bins)).select(
        *_INTERVAL_COLUMNS
    )


def bin_numeric(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prebins: str = "both",
    sample_rows: int | None = None,
) -> DataFrame:
    """Fit and write supervised bins for each numeric feature's latest value, and return the stored bins.

    ``prebins`` selects the candidate cut points: 'quantile', 'tree' (decision tree splits) or 'both'. They are computed
    from all labelled customers, or from a sample of about ``sample_rows`` rows.
    """
    bins = binning.fit_bins(
        _load_latest_numeric_features(spark, data_dir),
        rule=PrebinningRule(prebins, sample_rows),
    )
    return (
        TableStore.at(spark, out_dir)
        .write("bins/latest_numeric", bins.drop("fold"))
        .select(*_INTERVAL_COLUMNS)
    )


def optimal_bin_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the merge of equal-frequency bins that maximizes IV for each numeric feature and risk trend."""
    trends = binning.build_trend_table(
        binning.compute_fine_bins(_load_latest_numeric_features(spark, data_dir))
    )
    run_starts = array_join(col("run_starts").cast("array<string>"), ",")
    return trends.select("feature", "trend", "best_iv", run_starts.alias("run_starts"))


def bin_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the latest codes of each categorical feature by default rate to maximize IV."""
    inputs = Inputs(spark, data_dir)
    panel = inputs.panel("train")
    table = latest_table(panel, panel.categorical, inputs.labels()).checkpoint()
    code_bins = materialize(
        binning.merge_fine_bins(binning.compute_fine_bins(table, panel.categorical))
    )
    bin_stats = binning.build_bin_table(code_bins).select(
        "feature",
        "bin_no",
        "woe",
        F.sum("iv").over(Window.partitionBy("fold", "feature")).alias("feature_iv"),
    )
    return (
        code_bins.filter(col("bin_no") != MISSING_BIN)
        .join(bin_stats, ["feature", "bin_no"])
        .withColumn("code", col("lowest").cast("int"))
        .select(
            "feature", "code", "n_events", "n_non_events", "feature_iv", "bin_no", "woe"
        )
    )


def saved_binning_table(
    spark: SparkSession, data_dir: str, *, bin_fold: int = 0
) -> DataFrame:
    """Recompute the saved latest-statement bins' statistics on current labelled data, alongside the saved WoE."""
    inputs = Inputs(spark, data_dir)
    bins = inputs.saved_bins("latest", bin_fold)
    lookup = BinLookup.of(collect_bin_starts(bins))
    counts = (
        assign_bin_numbers(
            latest_table(inputs.panel("train"), lookup.features, inputs.labels()),
            lookup,
        )
        .groupBy("feature", "bin_no")
        .agg(
            F.sum("target").alias("n_events"),
            F.sum(1 - col("target")).alias("n_non_events"),
        )
    )
    saved_woe = bins.select("feature", "bin_no", col("woe").alias("saved_woe"))
    all_bins = counts.join(saved_woe, ["feature", "bin_no"], "full").fillna(
        0, ["n_events", "n_non_events"]
    )
    return binning.with_woe_iv(all_bins, ["feature"]).select(
        "feature", "bin_no", *BIN_STAT_COLUMNS, "saved_woe"
    )


def woe_transform(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, bin_fold: int = 0
) -> DataFrame:
    """WoE-encode both splits' history features with the saved bins, write them, and return them in long format."""
    inputs = Inputs(spark, data_dir)
    feature_store = FeatureStore(TableStore.at(spark, out_dir))
    lookup = BinLookup.of(collect_bin_starts(inputs.saved_bins("history", bin_fold)))

    def transform_split(split: str) -> DataFrame:
        woe = apply_bins(history_table(inputs.panel(split), lookup.features), lookup)
        stored = FeatureTable.from_wide(
            feature_store.write_table(f"features/woe/{split}", woe), woe.names, woe.ids
        )
        return stored.cells().select(
            "customer_id",
            get_name_at(woe.names).alias("column_name"),
            col("x").alias("woe"),
        )

    return for_each_split(spark, transform_split)


def bin_transform(
    spark: SparkSession, data_dir: str, *, bin_fold: int = 0
) -> DataFrame:
    """Look up the saved bin, default rate and bin label for every feature of each test customer's latest statement."""
    inputs = Inputs(spark, data_dir)
    bins = inputs.saved_bins("latest", bin_fold)
    lookup = BinLookup.of(collect_bin_starts(bins))
    binned_df = assign_bin_numbers(
        latest_table(inputs.panel("test"), lookup.features), lookup
    )
    bin_metadata = bins.select(
        "feature", "bin_no", "event_rate", bin_label().alias("bin_label")
    )
    fallback_label = when(col("bin_no") == MISSING_BIN, "missing").otherwise("unknown")
    return join_lookup(binned_df, bin_metadata, ["feature", "bin_no"], "left").select(
        "customer_id",
        "feature",
        "bin_no",
        coalesce("event_rate", lit(0.0)).alias("event_rate"),
        coalesce("bin_label", fallback_label).alias("bin_label"),
    )


def _load_labelled_histories(inputs: Inputs, features_dir: str | None) -> FeatureTable:
    features = get_history_features(inputs, features_dir)
    return features.table(
        "train", False, features.names(encoded=False), inputs.labels()
    )


def select_by_iv(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = MIN_INFORMATION_VALUE,
    features_dir: str | None = None,
) -> DataFrame:
    """Rank all history features by IV over equal-frequency bins, and select those at or above ``threshold``.

    Values are first rounded to nine decimals so that floating-point error does not split ties across bins.
    """
    table = _load_labelled_histories(Inputs(spark, data_dir), features_dir)
    fine_bins = binning.compute_fine_bins(
        table.rounded(9).checkpoint(), get_categorical_feature_names()
    )
    return binning.compute_information_values(
        binning.with_woe_iv(fine_bins, ["fold", "feature"]), threshold
    ).drop("fold")


def information_value(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = MIN_INFORMATION_VALUE,
    prebins: str = PrebinningRule.prebins,
    sample_rows: int | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Rank all history features by the IV of their fitted bins, the criterion for scorecard feature selection.

    The bins are fitted on all labelled customers and written to the store. See ``bin_numeric`` for the options.
    """
    table = _load_labelled_histories(Inputs(spark, data_dir), features_dir).checkpoint()
    bins = binning.fit_bins(
        table,
        get_categorical_feature_names(),
        rule=PrebinningRule(prebins, sample_rows),
    )
    return binning.compute_information_values(
        TableStore.at(spark, out_dir).write("bins/history", bins), threshold
    ).drop("fold")
