"""Jobs that evaluate out-of-fold scores. Duplicates and rows without a label or prediction are dropped."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, posexplode

from riskloom.functions.arithmetic import round_decimals
from riskloom.operators import blending, metrics
from riskloom.operators.history import history_table
from riskloom.operators.ordering import with_id_order
from riskloom.runtime import create_local_dataframe, materialize
from riskloom.sources.inputs import Inputs

__all__ = [
    "running_totals",
    "rank_metric",
    "approx_rank_metric",
    "cv_summary",
    "roc_curve",
    "confusion_matrix",
    "single_feature_rank_metric",
    "blend_weight_search",
]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return metrics.join_scores_with_labels(
        inputs.table("validation_scores"), inputs.labels()
    )


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by risk for each algorithm and compute the running totals of the weighted Lorenz curve."""
    return metrics.compute_lorenz_curve(_scores(spark, data_dir), ["algorithm"])


def rank_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each algorithm's normalized weighted Gini, capture rate in the riskiest 4%, and the mean of the two."""
    return metrics.rank_metric(_scores(spark, data_dir), ["algorithm"])


def approx_rank_metric(
    spark: SparkSession, data_dir: str, *, resolution: int = 512
) -> DataFrame:
    """Compute guaranteed bounds on each algorithm's rank metric without sorting the customers."""
    scores = materialize(
        _scores(spark, data_dir).select("algorithm", "prediction", "target")
    )
    return metrics.approximate_rank_metric(scores, ["algorithm"], resolution)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank metric for each fold and its unweighted mean per algorithm."""
    return metrics.compute_fold_metrics(_scores(spark, data_dir), ["algorithm"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve and AUC for each algorithm and fold."""
    return metrics.roc_curve(_scores(spark, data_dir), ["algorithm", "fold"])


def confusion_matrix(
    spark: SparkSession, data_dir: str, *, cutoff: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix at ``cutoff`` for each algorithm and fold."""
    return metrics.confusion_matrix(
        _scores(spark, data_dir), ["algorithm", "fold"], cutoff
    )


def single_feature_rank_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate rank metric of each numeric feature's history mean, in both sort directions."""
    inputs = Inputs(spark, data_dir)
    panel = inputs.panel("train")
    means = history_table(
        panel,
        [f"{column}_mean" for column in panel.numeric],
        with_id_order(inputs.labels()),
    )
    scores = (
        means.with_rows(means.rows.drop("customer_id"))
        .checkpoint()
        .cells()
        .filter("x IS NOT NULL")
        .select("*", posexplode(array(lit(1), lit(-1))).alias("side", "sign"))
        .select(
            (2 * col("slot") + col("side")).alias("ranking"),
            round_decimals(col("sign") * col("x"), 9).alias("prediction"),
            "id_order",
            "target",
        )
    )
    candidates = [
        (ranking_id, *pair)
        for ranking_id, pair in enumerate(product(panel.numeric, ("high", "low")))
    ]
    rankings = create_local_dataframe(
        spark, candidates, "ranking int, feature string, direction string"
    )
    return rankings.join(
        metrics.rank_metric(scores, ["ranking"], "id_order"), "ranking", "left"
    ).select(
        "feature",
        "direction",
        coalesce(col("n_defaults") + col("n_paid"), lit(0)).alias("n_customers"),
        "capture_rate",
        "normalized_gini",
        "metric",
    )


def blend_weight_search(
    spark: SparkSession, data_dir: str, *, steps: int = 10
) -> DataFrame:
    """Run a grid search over the three algorithms' blend weights in increments of 1 / ``steps``."""
    algorithms = [member.algorithm for member in blending.STANDARD_BLEND]
    return blending.search_weights(_scores(spark, data_dir), algorithms, steps)
