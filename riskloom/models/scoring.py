"""Score a feature table with multiple fold models in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from riskloom.functions.arithmetic import sigmoid
from riskloom.functions.arrays import constant_array, get_name_at
from riskloom.functions.vectorized import (
    to_list_array,
    to_numpy_matrix,
    to_numpy_vector,
    map_columns,
)
from riskloom.operators.feature_table import FeatureTable


class FoldModel(Protocol):
    """A model trained with the customers in ``fold`` held out."""

    algorithm: str
    fold: int
    features: tuple[str, ...]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds of default for each row of a matrix whose columns are ``features``."""


def get_required_features(models: Iterable[FoldModel]) -> list[str]:
    """Return the sorted names of the features used by any of the models."""
    return sorted({name for model in models for name in model.features})


def _predict_log_odds(
    table: FeatureTable, models: Sequence[FoldModel], held_out_only: bool
) -> DataFrame:
    """Replace each row's features with a ``by_model`` array holding one log-odds per model."""
    df = table.rows.withColumnRenamed("fold", "own_fold")
    feature_indices = [
        np.array(table.slots(model.features), dtype=int) for model in models
    ]

    def predict_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        values = to_numpy_matrix(batch["values"])
        log_odds = np.zeros((len(values), len(models)))
        for slot, model in enumerate(models):
            row_selector = (
                to_numpy_vector(batch["own_fold"]) == model.fold
                if held_out_only
                else slice(None)
            )
            log_odds[row_selector, slot] = model.log_odds(
                values[row_selector].take(feature_indices[slot], axis=1)
            )
        return [to_list_array(log_odds)]

    return map_columns(df, ["values"], "by_model array<double>", predict_batch)


def score(
    table: FeatureTable, models: Sequence[FoldModel], held_out_only: bool = False
) -> DataFrame:
    """Return one row per input row and model, with the model's ``algorithm``, ``fold`` and ``prediction``.

    An input ``fold`` column is renamed to ``own_fold``. With ``held_out_only``, each model scores only
    its held-out fold, giving out-of-fold predictions.
    """
    log_odds_df = _predict_log_odds(table, models, held_out_only)
    scores = log_odds_df.select(
        "*", posexplode("by_model").alias("slot", "log_odds")
    ).select(
        get_name_at(model.algorithm for model in models).alias("algorithm"),
        constant_array([model.fold for model in models], "int")[col("slot")].alias(
            "fold"
        ),
        *(column for column in log_odds_df.columns if column != "by_model"),
        sigmoid(col("log_odds")).alias("prediction"),
    )
    return scores.filter("fold = own_fold") if held_out_only else scores


def score_blend(
    table: FeatureTable, models: Sequence[FoldModel], weights: Sequence[float]
) -> DataFrame:
    """Compute each row's ``prediction`` as the weighted sum of the models' probabilities, without a shuffle."""
    blended = sum(
        weight * sigmoid(col("by_model")[slot]) for slot, weight in enumerate(weights)
    )
    return (
        _predict_log_odds(table, models, held_out_only=False)
        .withColumn("prediction", blended)
        .drop("by_model")
    )
