"""Exact Shapley values: decompose a customer's log-odds into a base value and one contribution per feature.

Features absent from a coalition are marginalized over a background dataset. Trees weight a node's children by their
background cover, or equally if no background row reaches the node, and scorecards use the mean weight of evidence.
Both need only one vector of means per model, which is computed from per-partition sums of the background data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.polynomial.legendre import leggauss
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from riskloom.functions.arrays import constant_array, get_name_at
from riskloom.functions.vectorized import (
    to_list_array,
    to_numpy_matrix,
    map_columns,
    slice_batches,
)
from riskloom.models.forest import Forest
from riskloom.models.scorecard import Scorecard
from riskloom.operators.feature_table import FeatureTable
from riskloom.runtime import collect_small

_LEAVES_AT_ONCE = 128


class _ScorecardExplainer:
    """Shapley values for an additive model: each term contributes its deviation from its background mean."""

    def __init__(self, model: Scorecard):
        self._model = model
        self.means = np.zeros(len(model.features))

    def sums(self, values: np.ndarray) -> np.ndarray:
        return self._model.bins.look_up(values).sum(axis=0)

    def base_value(self) -> float:
        return self._model.intercept + float(self._model.coefficients @ self.means)

    def contributions(self, values: np.ndarray) -> np.ndarray:
        return self._model.coefficients * (
            self._model.bins.look_up(values) - self.means
        )


class _ForestExplainer:
    """Shapley values for a tree ensemble, as a sum of leaf values each multiplied by one factor per path feature.

    A present feature's factor is 1 if the row satisfies its split conditions and 0 otherwise. An absent feature's
    factor is its background cover fraction. A feature's Shapley value in this product is the difference of its two
    factors times the integral of the other factors' product as they move from absent to present (Owen, 1972). The
    integrand is a polynomial, so Gauss-Legendre quadrature is exact. Rows that satisfy the same conditions on a
    leaf's path share one integral.
    """

    def __init__(self, model: Forest):
        internal_nodes = np.flatnonzero(model.column >= 0)
        leaves = np.flatnonzero(model.column < 0)
        parents = np.arange(len(model.column))
        parents[model.children[internal_nodes]] = internal_nodes[:, None]
        paths = [leaves, parents[leaves]]
        while (parents[paths[-1]] != paths[-1]).any():
            paths.append(parents[paths[-1]])
        self._model = model
        self._values = model.leaf_value[leaves]
        self.means = np.zeros(len(leaves))
        self._taken = np.column_stack(paths[:-1])
        self._tested = np.column_stack(paths[1:])
        # Short paths are padded with their root. Each non-padding step maps to the first step on the same feature.
        self._is_step, self._columns = self._taken != self._tested, model.column[
            self._tested
        ].clip(min=0)
        self._firsts = (self._columns[:, :, None] == self._columns[:, None, :]).argmax(
            axis=2
        )
        # A path's bitmask is packed with the leaf's index in its chunk, which would overflow int64 for very deep trees.
        self._bits = (
            self._is_step.astype(np.int64).astype(
                np.int64 if len(paths) < 48 else object
            )
            << self._firsts
        )

    def _runs(self) -> Iterator[slice]:
        n_leaves = len(self._values) if self._model.features else 0
        return (
            slice(start, start + _LEAVES_AT_ONCE)
            for start in range(0, n_leaves, _LEAVES_AT_ONCE)
        )

    def _failures(self, columns: np.ndarray, chunk: slice) -> np.ndarray:
        """Return a bitmask per leaf and row of the path features with at least one unsatisfied split condition."""
        nodes, inverse = np.unique(self._tested[chunk], return_inverse=True)
        children = self._model.step(nodes[:, None], columns[self._model.column[nodes]])
        masks = np.zeros((len(self._bits[chunk]), columns.shape[1]), self._bits.dtype)
        for splits, expected, bits in zip(
            inverse.reshape(len(masks), -1).T, self._taken[chunk].T, self._bits[chunk].T
        ):
            active = np.flatnonzero(bits)
            masks[active] |= (
                children[splits[active]] != expected[active, None]
            ) * bits[active, None]
        return masks

    def _unknown(self) -> np.ndarray:
        weights = (self.means[:, None] * self._is_step).ravel()
        n_nodes = len(self._model.column)
        cover, parent_cover = (
            np.bincount(nodes.ravel(), weights, n_nodes)[nodes]
            for nodes in (self._taken, self._tested)
        )
        fractions = np.divide(
            cover, parent_cover, out=np.full(cover.shape, 0.5), where=parent_cover > 0
        )
        fractions, factors = np.where(self._is_step, fractions, 1.0), np.ones(
            fractions.shape
        )
        for step, first_steps in enumerate(self._firsts.T):
            factors[np.arange(len(first_steps)), first_steps] *= fractions[:, step]
        return factors

    def sums(self, values: np.ndarray) -> np.ndarray:
        leaf_counts = np.zeros(len(self._values))
        columns = np.ascontiguousarray(values.T)
        for chunk in self._runs():
            leaf_counts[chunk] = (self._failures(columns, chunk) == 0).sum(axis=1)
        return leaf_counts

    def base_value(self) -> float:
        return float(self._values @ self._unknown().prod(axis=1))

    def contributions(self, values: np.ndarray) -> np.ndarray:
        cover_fractions, (points, weights) = self._unknown(), leggauss(
            (self._taken.shape[1] + 1) // 2
        )
        shap_values = np.zeros(values.size)
        columns = np.ascontiguousarray(values.T)
        row_offsets = values.shape[1] * np.arange(len(values))
        steps = np.arange(self._taken.shape[1])
        for chunk in self._runs():
            masks = self._failures(columns, chunk)
            n_leaves = len(masks)
            keys, inverse = np.unique(
                masks * n_leaves + np.arange(n_leaves)[:, None], return_inverse=True
            )
            leaves = chunk.start + (keys % n_leaves).astype(int)
            present = keys // n_leaves >> steps[:, None] & 1 == 0
            absent = cover_fractions.T.take(leaves, axis=1)
            delta, integrals = present - absent, 0
            for point, weight in zip((points + 1) / 2, weights / 2):
                factors = absent + point * delta
                integrals += (
                    weight * factors.prod(axis=0) / np.where(factors > 0, factors, 1)
                )
            for step, terms in enumerate(self._values[leaves] * delta * integrals):
                active = self._is_step[chunk, step]
                flat_indices = self._columns[chunk, step][active, None] + row_offsets
                np.add.at(
                    shap_values,
                    flat_indices.ravel(),
                    terms.take(inverse.reshape(masks.shape)[active].ravel()),
                )
        return shap_values.reshape(values.shape)


def explain(
    table: FeatureTable, background: FeatureTable, models: Sequence[Forest | Scorecard]
) -> DataFrame:
    """Return the ``contribution`` and ``base_value`` for each model, input row and ``feature`` used by the model.

    The base value and a row's contributions sum to its log-odds. Input rows are not shuffled.
    """
    explainers = [
        (
            _ForestExplainer(model)
            if isinstance(model, Forest)
            else _ScorecardExplainer(model)
        )
        for model in models
    ]
    background_cols, input_cols = (
        [np.array(source.slots(model.features), int) for model in models]
        for source in (background, table)
    )
    offsets = np.cumsum([1, *(len(explainer.means) for explainer in explainers)])

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(offsets[-1])
        for batch in slice_batches(batches):
            values = to_numpy_matrix(batch["values"])
            total += np.hstack(
                [
                    len(values),
                    *(
                        e.sums(values[:, cols])
                        for e, cols in zip(explainers, background_cols)
                    ),
                ]
            )
        yield pa.record_batch({"slot": np.arange(len(total)), "amount": total})

    sums = background.rows.select("values").mapInArrow(
        sum_partition, "slot bigint, amount double"
    )
    sums = collect_small(
        sums.groupBy("slot").agg(F.sum("amount").alias("amount")),
        "the background's sums",
    )
    totals = np.bincount(sums["slot"], sums["amount"], offsets[-1])
    for explainer, model_totals in zip(explainers, np.split(totals, offsets)[1:]):
        explainer.means = model_totals / max(totals[0], 1)

    def explain_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        values = to_numpy_matrix(batch["values"])
        return [
            to_list_array(
                np.hstack(
                    [
                        e.contributions(values[:, cols])
                        for e, cols in zip(explainers, input_cols)
                    ]
                )
            )
        ]

    model_indices = [
        index for index, model in enumerate(models) for _ in model.features
    ]
    df = map_columns(
        table.rows, ["values"], "contributions array<double>", explain_batch
    )
    df = df.select(
        *table.ids, posexplode("contributions").alias("slot", "contribution")
    )
    return df.withColumn(
        "model", constant_array(model_indices, "int")[col("slot")]
    ).select(
        get_name_at((model.algorithm for model in models), "model").alias("algorithm"),
        constant_array([model.fold for model in models], "int")[col("model")].alias(
            "fold"
        ),
        *table.ids,
        get_name_at(name for model in models for name in model.features).alias(
            "feature"
        ),
        "contribution",
        constant_array([e.base_value() for e in explainers], "double")[
            col("model")
        ].alias("base_value"),
    )
