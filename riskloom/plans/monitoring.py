"""Jobs that monitor saved models: backtesting how early they detect defaults, and measuring feature drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dense_rank,
    greatest,
    lit,
    log,
    try_divide,
)

from riskloom.functions.arithmetic import round_decimals
from riskloom.models.bins import BinLookup, assign_bin_numbers, collect_bin_starts
from riskloom.models.scoring import get_required_features, score_blend
from riskloom.operators.blending import STANDARD_BLEND
from riskloom.operators.columns import union_with_tag
from riskloom.operators.history import (
    history_table,
    latest_table,
    build_monthly_history_table,
)
from riskloom.operators.metrics import rank_metric
from riskloom.operators.skew import join_lookup
from riskloom.plans.scoring import load_blend_members
from riskloom.runtime import materialize, map_concurrently
from riskloom.schema import SPLITS
from riskloom.sources.inputs import Inputs

__all__ = ["month_end_backtest", "scorecard_stability"]

# Customer count substituted for empty bins to avoid log(0) in the PSI.
_EMPTY_BIN_PSEUDOCOUNT = 0.5


def month_end_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    members: Sequence[tuple[str, int, float]] = STANDARD_BLEND,
) -> DataFrame:
    """Score the labelled train customers with the saved blend, using their histories as of each month end.

    Each month includes the statements dated in or before it, regardless of arrival time, so a customer has a row for
    every month from their first statement onward. ``month_metric`` is the month's rank metric on predictions rounded
    to nine decimals, and shows how early the blend detects defaults.
    """
    inputs = Inputs(spark, data_dir)
    models, weights = load_blend_members(inputs, members)
    panel = inputs.panel("train")
    table = build_monthly_history_table(
        panel, [f"{panel.date}_count", *get_required_features(models)], inputs.labels()
    )
    table_with_counts = table.with_rows(
        table.rows.withColumn("n_statements", col("values")[0].cast("bigint"))
    )
    scores = materialize(score_blend(table_with_counts, models, weights))
    metrics = rank_metric(
        scores.withColumn("prediction", round_decimals(col("prediction"), 9)),
        ["month_start"],
    )
    metrics = materialize(
        metrics.select("month_start", col("metric").alias("month_metric"))
    )
    return join_lookup(scores, metrics, ["month_start"]).select(
        "month_start",
        "customer_id",
        "target",
        "n_statements",
        "prediction",
        "month_metric",
    )


def scorecard_stability(
    spark: SparkSession, data_dir: str, *, bin_fold: int = 0
) -> DataFrame:
    """Measure train-to-test drift in each scorecard feature's distribution over its saved bins.

    ``psi`` is a bin's contribution to the population stability index, ``feature_psi`` is the sum per feature, and
    ``drift_rank`` ranks a scorecard's features by descending PSI. Missing values go to bin -1 and unseen codes to
    bin -2. Labels are not used, so the job can run before any test outcome is known.
    """
    inputs = Inputs(spark, data_dir)
    table_builders = {"history": history_table, "latest": latest_table}

    def count_bins(scorecard: str) -> DataFrame:
        lookup = BinLookup.of(
            collect_bin_starts(inputs.saved_bins(scorecard, bin_fold))
        )
        binned_df = assign_bin_numbers(
            table_builders[scorecard](inputs.joint_panel(), lookup.features), lookup
        )
        split_counts = (
            count_if(col("split") == split).alias(f"n_{split}") for split in SPLITS
        )
        return binned_df.groupBy("feature", "bin_no").agg(*split_counts)

    counts = union_with_tag(
        dict(zip(table_builders, map_concurrently(spark, count_bins, table_builders))),
        "scorecard",
    )
    feature_window = Window.partitionBy("scorecard", "feature")
    train_share, test_share = (
        try_divide(
            greatest(f"n_{split}", lit(_EMPTY_BIN_PSEUDOCOUNT)),
            F.sum(f"n_{split}").over(feature_window),
        )
        for split in SPLITS
    )
    rank_window = Window.partitionBy("scorecard").orderBy(
        round_decimals(col("feature_psi"), 9).desc(), "feature"
    )
    return (
        counts.withColumn(
            "psi", (test_share - train_share) * log(test_share / train_share)
        )
        .withColumn("feature_psi", F.sum("psi").over(feature_window))
        .withColumn("drift_rank", dense_rank().over(rank_window))
    )
