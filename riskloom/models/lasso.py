"""L1-regularized logistic regression on unscaled weights of evidence, fitted with MLlib."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression

from riskloom.models.design import build_design_matrix, count_training_classes
from riskloom.operators.feature_table import FeatureTable
from riskloom.runtime import checkpoint, map_concurrently


class LassoFit(NamedTuple):
    """The fitted coefficients (intercept first) and the final objective value."""

    coefficients: np.ndarray
    objective: float


def fit_lasso(
    table: FeatureTable,
    folds: Sequence[int],
    c: float = 1.0,
    tolerance: float = 1e-10,
    max_iterations: int = 2_000,
) -> dict[int, LassoFit]:
    """Fit one model per held-out fold concurrently, skipping folds whose training set lacks a class.

    Each fit minimizes ``c`` times the total log loss plus the L1 norm of the coefficients, which shrinks the
    coefficients of redundant features to exactly 0.
    """
    class_counts = count_training_classes(table.rows, folds)
    design_df = checkpoint(
        build_design_matrix(
            table, max(count.n_customers for count in class_counts.values())
        )
    )

    def fit_fold(fold: int) -> LassoFit:
        scale = c * class_counts[fold].n_customers
        model = LogisticRegression(
            regParam=1 / scale,
            elasticNetParam=1.0,
            standardization=False,
            maxIter=max_iterations,
            tol=tolerance,
        ).fit(design_df.filter(f"fold <> {fold}"))
        coefficients = np.append(model.intercept, model.coefficients.toArray())
        return LassoFit(coefficients, scale * model.summary.objectiveHistory[-1])

    trainable_folds = [fold for fold in folds if class_counts[fold].has_both_classes]
    return dict(
        zip(
            trainable_folds,
            map_concurrently(design_df.sparkSession, fit_fold, trainable_folds),
        )
    )
