"""Gradient-boosted trees loaded from a node table into NumPy arrays for scoring on executors."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct

from riskloom.functions.arrays import constant_array, get_name_at
from riskloom.functions.vectorized import (
    to_numpy_matrix,
    to_numpy_vector,
    slice_batches,
)
from riskloom.operators.feature_table import FeatureTable
from riskloom.runtime import collect_small

_LEAF = -1

# The largest model, with 2,500 trees of depth 10, has 5.1 million nodes.
MAX_MODEL_NODES = 6_000_000
NODE_BATCH_SIZE = 500_000


@dataclass(frozen=True, eq=False)
class Forest:
    """The tree ensemble of one fold, stored as arrays indexed by node.

    Each internal node splits on the feature in ``column``. Its three ``children`` handle values below the threshold,
    values at or above it, and missing values. The log-odds of default is the sum of the leaf values reached.
    Infinities are compared numerically, unless the model was trained with them replaced by ``infinity_as``.
    """

    algorithm: str
    fold: int
    features: tuple[str, ...]
    tree_nos: np.ndarray
    roots: np.ndarray
    column: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    leaf_value: np.ndarray
    infinity_as: float | None

    @classmethod
    def from_nodes(cls, algorithm: str, fold: int, nodes: pd.DataFrame) -> Forest:
        """Build a forest from one model's rows of the node table."""
        nodes = nodes.sort_values(["tree_no", "node_no"])
        node_index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
        children = np.column_stack(
            [
                node_index.get_indexer(
                    pd.MultiIndex.from_frame(nodes[["tree_no", child_col]])
                )
                for child_col in ("yes_node", "no_node", "missing_node")
            ]
        )
        column, features = pd.factorize(
            nodes["feature"].where(nodes["yes_node"] != _LEAF), sort=True
        )
        if (children[column != _LEAF] < 0).any():
            raise ValueError(
                f"a tree of {algorithm} fold {fold} links to a node that does not exist"
            )
        roots = np.flatnonzero(nodes["node_no"] == 0)
        infinity_as = nodes.iloc[0].get("infinity_as")
        return cls(
            algorithm=algorithm,
            fold=int(fold),
            features=tuple(features),
            tree_nos=nodes["tree_no"].to_numpy()[roots],
            roots=roots,
            column=column,
            threshold=nodes["threshold"].to_numpy(),
            children=children,
            leaf_value=nodes["leaf_value"].to_numpy(),
            infinity_as=None if pd.isna(infinity_as) else float(infinity_as),
        )

    def digest(self) -> str:
        """Return a SHA-256 hash of all fields that affect predictions."""
        digest = hashlib.sha256(repr((self.features, self.infinity_as)).encode())
        for array in (
            self.roots,
            self.column,
            self.threshold,
            self.children,
            self.leaf_value,
        ):
            digest.update(array.tobytes())
        return digest.hexdigest()

    def step(self, nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Evaluate each node's split on its value in ``x`` and return the selected child."""
        if self.infinity_as is not None:
            x = np.where(np.isinf(x), self.infinity_as, x)
        return self.children[nodes, (x >= self.threshold[nodes]) + 2 * np.isnan(x)]

    def _descend(
        self,
        start_nodes: np.ndarray,
        route: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Return the leaf values reached from ``start_nodes``. ``route(path_ids, nodes)`` advances one level."""
        nodes = start_nodes.copy()
        path_ids = np.flatnonzero(self.column[nodes] != _LEAF)
        while path_ids.size:
            nodes[path_ids] = route(path_ids, nodes[path_ids])
            path_ids = path_ids[self.column[nodes[path_ids]] != _LEAF]
        return self.leaf_value[nodes]

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row and tree."""
        n_trees = len(self.roots)

        def route(path_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            return self.step(nodes, values[path_ids // n_trees, self.column[nodes]])

        return self._descend(np.tile(self.roots, len(values)), route).reshape(
            len(values), n_trees
        )

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds of default for each row."""
        return self.leaves(values).sum(axis=1)

    def swap_effects(self, values: np.ndarray, donors: np.ndarray) -> np.ndarray:
        """Return the change in each row's log-odds when each feature in turn is replaced by its value in ``donors``.

        A swap matters only where the donor value diverges from the row's original decision path, so only those
        subtrees are traversed. The cost scales with tree depth, not with the number of features.
        """
        n_trees = len(self.roots)
        n_features = len(self.features)
        divergences = [np.empty((3, 0), dtype=int)]

        def route_original(path_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            indices = path_ids // n_trees, self.column[nodes]
            original_child = self.step(nodes, values[indices])
            donor_child = self.step(nodes, donors[indices])
            divergences.append(
                np.stack([path_ids, indices[1], donor_child])[
                    :, original_child != donor_child
                ]
            )
            return original_child

        original_leaves = self._descend(
            np.tile(self.roots, len(values)), route_original
        )
        all_divergences = np.hstack(divergences)
        _, first_indices = np.unique(
            all_divergences[0] * n_features + all_divergences[1], return_index=True
        )
        original_path_ids, swapped_cols, start_nodes = all_divergences[:, first_indices]
        rows = original_path_ids // n_trees

        def route_swapped(path_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            indices = rows[path_ids], self.column[nodes]
            return self.step(
                nodes,
                np.where(
                    indices[1] == swapped_cols[path_ids],
                    donors[indices],
                    values[indices],
                ),
            )

        deltas = (
            self._descend(start_nodes, route_swapped)
            - original_leaves[original_path_ids]
        )
        return np.bincount(
            rows * n_features + swapped_cols, deltas, minlength=values.size
        ).reshape(values.shape)


def load_forests(nodes: DataFrame) -> list[Forest]:
    """Load all models from a node table, ordered by algorithm and fold.

    Small models are collected in batches and large ones separately, so the row limit applies per model.
    """

    def build_forests(nodes_pdf: pd.DataFrame) -> list[Forest]:
        return [
            Forest.from_nodes(*key, group)
            for key, group in nodes_pdf.groupby(["algorithm", "fold"])
        ]

    if (
        first_batch := nodes.limit(NODE_BATCH_SIZE).toArrow()
    ).num_rows < NODE_BATCH_SIZE:
        return build_forests(first_batch.to_pandas())
    sizes = collect_small(
        nodes.groupBy("algorithm", "fold").count(), "the list of models"
    )
    sizes = sizes.sort_values(["algorithm", "fold"])
    forests = []
    for _, batch in sizes.groupby(sizes["count"].cumsum() // NODE_BATCH_SIZE):
        keys = [
            struct(lit(algorithm), lit(fold))
            for algorithm, fold, _ in batch.itertuples(index=False)
        ]
        batch_nodes = nodes.where(struct("algorithm", "fold").isin(keys))
        forests += build_forests(
            collect_small(
                batch_nodes, "a model's node table", MAX_MODEL_NODES + NODE_BATCH_SIZE
            )
        )
    return forests


def staged_log_loss(table: FeatureTable, forests: Sequence[Forest]) -> DataFrame:
    """Compute each model's mean log loss per boosting round on the rows matching its ``algorithm`` and ``fold``.

    ``is_best`` flags each model's lowest loss. Losses are aggregated map-side, so only partial sums are shuffled.
    """
    feature_indices = [
        np.array(table.slots(forest.features), dtype=int) for forest in forests
    ]

    def sum_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            values = to_numpy_matrix(batch["values"])
            targets = to_numpy_vector(batch["target"])
            algorithms = to_numpy_vector(batch["algorithm"])
            folds = to_numpy_vector(batch["fold"])
            for slot, forest in enumerate(forests):
                mask = (algorithms == forest.algorithm) & (folds == forest.fold)
                log_odds = forest.leaves(
                    values[mask].take(feature_indices[slot], axis=1)
                ).cumsum(axis=1)
                losses = np.logaddexp(0, log_odds * (1 - 2 * targets[mask, None])).sum(
                    axis=0
                )
                slots = np.full(len(losses), slot, np.int32)
                sizes = np.full(len(losses), mask.sum())
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "tree_no": forest.tree_nos,
                        "size": sizes,
                        "loss": losses,
                    }
                )

    sums = table.rows.mapInArrow(
        sum_losses, "slot int, tree_no int, size bigint, loss double"
    ).where("size > 0")
    mean_losses = sums.groupBy("slot", "tree_no").agg(
        F.sum("size").alias("n_customers"),
        (F.sum("loss") / F.sum("size")).alias("log_loss"),
    )
    return mean_losses.select(
        get_name_at(forest.algorithm for forest in forests).alias("algorithm"),
        constant_array([forest.fold for forest in forests], "int")[col("slot")].alias(
            "fold"
        ),
        "tree_no",
        "n_customers",
        "log_loss",
        (
            row_number().over(Window.partitionBy("slot").orderBy("log_loss", "tree_no"))
            == 1
        ).alias("is_best"),
    )
