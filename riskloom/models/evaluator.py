"""Rank metric evaluator for MLlib's model selection tools."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.operators.metrics import rank_metric


class RankMetricEvaluator(Evaluator):
    """Evaluates any MLlib classifier's output, for example in a ``CrossValidator``; returns NaN if a class is absent.

    ``probability`` is a class probability vector or any numeric score that increases with risk. ``key`` breaks ties.
    """

    def __init__(
        self,
        label: str = "target",
        probability: str = "probability",
        key: str = "customer_id",
    ):
        super().__init__()
        self._label = label
        self._probability = probability
        self._key = key

    def evaluate_each(self, dataset: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Compute ``metric`` per combination of ``group_cols``, so a whole hyperparameter search takes one job."""
        is_vector = isinstance(dataset.schema[self._probability].dataType, VectorUDT)
        risk_score = (
            vector_to_array(col(self._probability))[1]
            if is_vector
            else col(self._probability)
        )
        key = col(self._key).alias("customer_id")
        target = col(self._label).cast("int").alias("target")
        scores = dataset.select(
            *group_cols, key, target, risk_score.alias("prediction")
        )
        return rank_metric(scores, group_cols).select(*group_cols, "metric")

    def _evaluate(self, dataset: DataFrame) -> float:
        metric = self.evaluate_each(dataset, []).first().metric
        return math.nan if metric is None else metric
