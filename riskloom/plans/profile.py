"""Profiling jobs for the raw statements. Duplicate statements are counted unless a job says otherwise."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import density, profiling, sketches
from riskloom.operators.columns import for_each_split
from riskloom.operators.correlation import pairwise_correlation
from riskloom.panel import Panel
from riskloom.runtime import map_concurrently
from riskloom.sources.inputs import Inputs
from riskloom.sources.store import TableStore

__all__ = [
    "profile_report",
    "dataset_overview",
    "target_distribution",
    "target_by_date",
    "customers_by_date",
    "history_lengths",
    "presence_by_target",
    "short_history_causes",
    "single_statement_customers",
    "missing_profile",
    "missing_patterns",
    "category_by_target",
    "density_by_target",
    "correlation_matrix",
    "binary_columns",
    "approx_bin_edges",
    "approx_distinct_profile",
]


def _profile_each_split(
    spark: SparkSession, data_dir: str, describe: Callable[[Panel], DataFrame]
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return for_each_split(spark, lambda split: describe(inputs.panel(split)))


def _load_train_data(spark: SparkSession, data_dir: str) -> tuple[Panel, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.panel("train"), inputs.labels()


def column_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column of both splits with its role, family, type and completeness counts."""
    return _profile_each_split(spark, data_dir, profiling.column_catalogue)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, customer count and date range of train and test, and whether their dates overlap."""
    global_window = Window.partitionBy()
    dates_overlap = F.max("first_date").over(global_window) <= F.min("last_date").over(
        global_window
    )
    overview_df = _profile_each_split(spark, data_dir, profiling.overview)
    return overview_df.withColumn(
        "dates_overlap", dates_overlap & (F.min("n_rows").over(global_window) > 0)
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance over labelled statements, and over customers corrected for payer downsampling."""
    return profiling.target_distribution(*_load_train_data(spark, data_dir))


def target_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled statements per date and class, to check whether the default rate is stable over time."""
    return profiling.target_by_date(*_load_train_data(spark, data_dir))


def customers_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled customers billed on each date, to show weekly seasonality."""
    return profiling.customers_by_date(*_load_train_data(spark, data_dir))


def history_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled customers by number of statement dates."""
    return profiling.history_lengths(*_load_train_data(spark, data_dir))


def presence_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled customers by class and number of distinct statements."""
    return profiling.presence_by_target(*_load_train_data(spark, data_dir))


def short_history_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by history type: late entry, early exit, gaps and full history."""
    return profiling.summarize_history_types(*_load_train_data(spark, data_dir))


def single_statement_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with one distinct statement, whose lag, difference and deviation features are undefined."""
    return profiling.single_statement_customers(Inputs(spark, data_dir).joint_panel())


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by missing values in labelled train rows and in test, and compare the two."""
    inputs = Inputs(spark, data_dir)
    return profiling.compare_missing(
        inputs.panel("train"), inputs.labels(), inputs.panel("test")
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify missing values as systematic or sporadic by their position in a customer's distinct statements."""
    return profiling.missing_patterns(Inputs(spark, data_dir).joint_panel(), ["split"])


def category_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category shares of each categorical feature for payers and for defaulters."""
    return profiling.compute_category_shares(*_load_train_data(spark, data_dir))


def density_by_target(
    spark: SparkSession, data_dir: str, *, n_points: int = 200
) -> DataFrame:
    """Estimate the smoothed density of every numeric feature for payers and for defaulters."""
    return density.density_by_target(
        profiling.build_labelled_panel(*_load_train_data(spark, data_dir)), n_points
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between all numeric features and the target."""
    panel = profiling.build_labelled_panel(*_load_train_data(spark, data_dir))
    return pairwise_correlation(panel.statements, [*panel.numeric, "target"])


def binary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features with exactly two distinct values in train, regardless of their declared role."""
    return sketches.find_binary_features(Inputs(spark, data_dir).panel("train"))


def approx_bin_edges(
    spark: SparkSession, data_dir: str, *, n_bins: int = 20
) -> DataFrame:
    """Compute approximate quantile bin edges for every numeric feature in train and in test."""
    return _profile_each_split(
        spark, data_dir, lambda panel: sketches.approximate_edges(panel, n_bins)
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column, to identify constant, binary and categorical columns."""
    return _profile_each_split(
        spark, data_dir, lambda panel: sketches.approximate_distinct(panel.statements)
    )


def profile_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the source table of every exploratory chart under ``profile``, and return the column catalogue."""
    store = TableStore.at(spark, out_dir).child("profile")
    reports = (
        column_catalogue,
        density_by_target,
        correlation_matrix,
        missing_profile,
        category_by_target,
        dataset_overview,
        target_distribution,
        target_by_date,
        customers_by_date,
        history_lengths,
        presence_by_target,
    )
    return map_concurrently(
        spark,
        lambda report: store.write(report.__name__, report(spark, data_dir)),
        reports,
    )[0]
