"""Calibrate ranking scores to default probabilities for the whole portfolio using isotonic regression."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.functions.labels import class_weight
from riskloom.runtime import collect_small, materialize, map_concurrently

MAX_ALGORITHMS = 1_000


def fit_calibration(scores: DataFrame) -> dict[str, IsotonicRegressionModel]:
    """Fit a weighted isotonic regression of ``target`` on ``prediction`` for each ``algorithm``.

    The weights correct for downsampling of non-defaulters. Tied scores are aggregated first to avoid data skew.
    """
    weight = F.sum(class_weight()).cast("double")
    rate = F.sum("target") / weight
    pooled = materialize(
        scores.groupBy("algorithm", "prediction").agg(
            weight.alias("weight"), rate.alias("rate")
        )
    )
    algorithms = collect_small(
        pooled.select("algorithm").distinct(), "the list of algorithms", MAX_ALGORITHMS
    )

    def fit_calibrator(algorithm: str) -> tuple[str, IsotonicRegressionModel]:
        regression = IsotonicRegression(
            featuresCol="prediction", labelCol="rate", weightCol="weight"
        )
        regression.setPredictionCol("default_probability")
        return algorithm, regression.fit(pooled.filter(col("algorithm") == algorithm))

    return dict(
        map_concurrently(
            scores.sparkSession, fit_calibrator, sorted(algorithms["algorithm"])
        )
    )


def calibrate(
    predictions: DataFrame, models: Mapping[str, IsotonicRegressionModel]
) -> DataFrame:
    """Add a calibrated ``default_probability`` column, which is null for algorithms without a calibration model.

    Probabilities are linearly interpolated between fitted scores and constant outside their range.
    """
    uncalibrated = predictions.filter(~col("algorithm").isin(*models))
    calibrated_dfs = (
        model.transform(predictions.filter(col("algorithm") == name))
        for name, model in models.items()
    )
    return reduce(
        DataFrame.union,
        calibrated_dfs,
        uncalibrated.withColumn("default_probability", lit(None).cast("double")),
    )
