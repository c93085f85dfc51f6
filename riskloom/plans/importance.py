"""Jobs that compute feature importance for the saved tree models and use it for feature selection."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.models.forest import Forest, load_forests
from riskloom.models.permutation import permutation_importance
from riskloom.models.scoring import get_required_features
from riskloom.operators import importance
from riskloom.operators.columns import union_with_tag
from riskloom.operators.encoding import get_encoded_history_names
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.history import history_table
from riskloom.operators.ordering import with_id_order
from riskloom.operators.skew import join_lookup
from riskloom.plans.datasets import store_folds
from riskloom.runtime import collect_small, create_local_dataframe, map_concurrently
from riskloom.schema import N_FOLDS, SEED, SPLITS
from riskloom.sources.feature_store import FeatureStore
from riskloom.sources.inputs import Inputs
from riskloom.sources.store import TableStore, compute_fingerprint

__all__ = [
    "split_importance",
    "top_mean_importance",
    "unused_features",
    "permutation_importance_shallow",
    "permutation_importance_large_leaf",
    "mean_permutation_importance",
    "select_by_permutation",
    "select_from_fold_store",
]

# A feature is dropped when the mean metric change after permuting it is at or above the threshold.
PERMUTATION_THRESHOLDS = {"shallow": 0.0, "large_leaf": -0.000001}

_PERMUTATION_MEANS_PATH = "permutation/means/permutation_means.parquet"


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the splits on each feature in each saved fold model, pivoted by fold."""
    return importance.pivot_split_counts(Inputs(spark, data_dir).tree_nodes())


def top_mean_importance(
    spark: SparkSession, data_dir: str, *, top: int = 150
) -> DataFrame:
    """Return each algorithm's top features by mean split count across the saved fold models."""
    ranked_df = importance.compute_mean_split_importance(
        Inputs(spark, data_dir).tree_nodes()
    )
    return ranked_df.filter(col("importance_rank") <= top)


def unused_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input features that no saved fold model splits on."""
    inputs = Inputs(spark, data_dir)
    return importance.unused_features(inputs.tree_inputs(), inputs.tree_nodes())


class HoldoutSet(NamedTuple):
    """Holdout data for model evaluation.

    ``stamp`` returns a fold's fingerprint for change detection. ``customers`` builds the feature table for the given
    models, with ``target``, ``id_order`` and each customer's holdout ``fold``. ``apart`` means the folds are stored
    separately, so loading them together has no benefit and each model gets its own table.
    """

    stamp: Callable[[int], str | None]
    customers: Callable[[Sequence[Forest]], FeatureTable]
    apart: bool = False


def permutation_reports(
    store: TableStore,
    forests: Sequence[Forest],
    names: Sequence[str],
    held_out: HoldoutSet,
    seed: int = SEED,
) -> DataFrame:
    """Return each forest's permutation report, reusing a stored one only if its trees and inputs are unchanged."""
    table_name = "permutation_reports.parquet"
    report_paths = {
        forest: f"{table_name}/algorithm={forest.algorithm}/fold={forest.fold}"
        for forest in forests
    }
    fingerprints = {
        forest: compute_fingerprint(
            forest.digest(), held_out.stamp(forest.fold), sorted(names), seed
        )
        for forest in forests
    }

    def write_report(forest: Forest) -> None:
        holdout_table = shared_table or held_out.customers([forest])
        fold_table = holdout_table.with_rows(
            holdout_table.rows.filter(col("fold") == forest.fold)
        )
        store.write(
            report_paths[forest],
            permutation_importance(fold_table, forest, names, seed).coalesce(1),
        )
        store.mark(report_paths[forest], fingerprints[forest])

    if pending_forests := [
        forest
        for forest in forests
        if not store.has(report_paths[forest], fingerprints[forest])
    ]:
        shared_table = None if held_out.apart else held_out.customers(pending_forests)
        map_concurrently(store.spark, write_report, pending_forests)
    return store.spark.read.option("basePath", store.path(table_name)).parquet(
        *map(store.path, report_paths.values())
    )


def _build_holdout_from_statements(inputs: Inputs, algorithm: str) -> HoldoutSet:
    """Build a holdout set from the algorithm's saved folds, computing features only for the requested folds."""
    fingerprint = inputs.stamp("train_statements", "train_labels", "validation_scores")

    def build_features(forests: Sequence[Forest]) -> FeatureTable:
        folds = [forest.fold for forest in forests]
        panel = inputs.panel("train")
        customers = with_id_order(
            inputs.saved_folds(algorithm)
            .filter(col("fold").isin(folds))
            .drop("algorithm")
        )
        if len(folds) < N_FOLDS:
            customer_ids = customers.select("customer_id")
            panel = panel.with_statements(
                join_lookup(panel.statements, customer_ids, panel.keys, "left_semi")
            )
        return history_table(
            panel, get_required_features(forests), customers
        ).checkpoint()

    return HoldoutSet(lambda _: fingerprint, build_features)


def _load_holdout_from_store(store: FeatureStore) -> HoldoutSet:
    """Return a holdout set that reads only the requested folds from a fold store."""

    def load_features(forests: Sequence[Forest]) -> FeatureTable:
        tables = {
            forest.fold: store.load_fold(forest.fold, get_required_features(forests))
            for forest in forests
        }
        combined = tables[forests[0].fold].with_rows(
            union_with_tag({fold: tables[fold].rows for fold in tables}, "fold")
        )
        customer_order = with_id_order(combined.rows.select("customer_id"))
        return combined.with_rows(
            join_lookup(combined.rows, customer_order, ["customer_id"])
        )

    return HoldoutSet(store.fold_stamp, load_features, apart=True)


def _evaluate_saved_models(
    inputs: Inputs,
    store: TableStore,
    algorithm: str,
    fold: int | None,
    seed: int,
    held_out: HoldoutSet,
) -> DataFrame:
    algorithm_filter = col("algorithm") == algorithm
    nodes = inputs.tree_nodes().filter(algorithm_filter)
    forests = load_forests(nodes if fold is None else nodes.filter(col("fold") == fold))
    if not forests:
        raise ValueError(
            f"there is no saved {algorithm} model"
            + ("" if fold is None else f" for fold {fold}")
        )
    names = collect_small(
        inputs.tree_inputs().filter(algorithm_filter), "the list of tree inputs"
    )["feature"]
    return permutation_reports(
        store.child(f"permutation/seed_{int(seed)}"),
        forests,
        list(names),
        held_out,
        seed,
    )


def _compute_saved_model_importance(
    inputs: Inputs,
    out_dir: str | None,
    algorithm: str,
    fold: int | None,
    seed: int,
    folds_dir: str | None,
) -> DataFrame:
    if folds_dir is None:
        held_out = _build_holdout_from_statements(inputs, algorithm)
    else:
        held_out = _load_holdout_from_store(
            FeatureStore(TableStore.at(inputs.spark, folds_dir))
        )
    reports = _evaluate_saved_models(
        inputs, TableStore.at(inputs.spark, out_dir), algorithm, fold, seed, held_out
    )
    return reports.select(
        "fold",
        "feature",
        "baseline_score",
        "permuted_score",
        "score_diff",
        "importance_rank",
    )


def permutation_importance_shallow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fold: int | None = None,
    seed: int = SEED,
    folds_dir: str | None = None,
) -> DataFrame:
    """Compute permutation importance for the saved shallow models, on one fold or all folds.

    Each fold's report is written as soon as it completes, and a rerun into the same directory skips folds whose
    trees and holdout data are unchanged. If set, ``folds_dir`` is the ``fold_store`` output to read holdout data from.
    """
    return _compute_saved_model_importance(
        Inputs(spark, data_dir), out_dir, "shallow", fold, seed, folds_dir
    )


def permutation_importance_large_leaf(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fold: int | None = None,
    seed: int = SEED,
    folds_dir: str | None = None,
) -> DataFrame:
    """Compute permutation importance for the saved large-leaf models, on one fold or all folds.

    Each fold's report is written as soon as it completes, and a rerun into the same directory skips folds whose
    trees and holdout data are unchanged. If set, ``folds_dir`` is the ``fold_store`` output to read holdout data from.
    """
    return _compute_saved_model_importance(
        Inputs(spark, data_dir), out_dir, "large_leaf", fold, seed, folds_dir
    )


def mean_permutation_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average the per-fold permutation reports into one ranked table per algorithm.

    The result is written to ``permutation/means``, which feature selection accepts as a data directory.
    """
    means = importance.mean_permutation_importance(
        Inputs(spark, data_dir).table("permutation_reports")
    )
    return TableStore.at(spark, out_dir).write(
        _PERMUTATION_MEANS_PATH, means, ["algorithm"]
    )


def flag_features_by_permutation(
    inputs: Inputs, names: Sequence[str], thresholds: Mapping[str, float | None]
) -> DataFrame:
    """Flag each feature in ``names`` as kept or dropped per algorithm, based on the saved permutation reports."""
    candidates = create_local_dataframe(
        inputs.spark,
        [
            (algorithm, name, threshold)
            for algorithm, threshold in thresholds.items()
            for name in names
        ],
        "algorithm string, feature string, threshold double",
    )
    return importance.select_by_permutation(candidates, inputs.permutation_means())


def get_selected_features(selection_df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the features in ``names`` that ``selection_df`` flags as kept, preserving their order."""
    selected_names = set(
        collect_small(
            selection_df.filter("kept").select("feature"), "the list of features"
        )["feature"]
    )
    return [name for name in names if name in selected_names]


def select_by_permutation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thresholds: Mapping[str, float | None] = PERMUTATION_THRESHOLDS,
) -> DataFrame:
    """Write each algorithm's encoded feature tables with only the features selected by permutation importance.

    A threshold of None keeps every feature. Returns the selection result for each candidate feature.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, out_dir).child("features/selected")
    names = get_encoded_history_names(inputs.joint_panel())
    selection_df = store.write(
        "verdicts", flag_features_by_permutation(inputs, names, thresholds)
    )
    selected_names = {
        algorithm: get_selected_features(
            selection_df.filter(col("algorithm") == algorithm), names
        )
        for algorithm in thresholds
    }

    def write_split(split: str) -> None:
        table = history_table(
            inputs.panel(split), get_selected_features(selection_df, names)
        ).checkpoint()
        map_concurrently(
            spark,
            lambda algorithm: FeatureStore(store).write_table(
                f"{algorithm}/{split}", table.select(selected_names[algorithm])
            ),
            selected_names,
        )

    map_concurrently(spark, write_split, SPLITS)
    return selection_df


def select_from_fold_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folds_dir: str | None = None,
    fold: int | None = None,
    seed: int = SEED,
    thresholds: Mapping[str, float | None] = PERMUTATION_THRESHOLDS,
) -> DataFrame:
    """Evaluate both algorithms' saved trees on one fold store, and select features by mean permutation importance.

    If ``folds_dir``, the output directory of ``fold_store``, is set, only the saved trees and that store are read;
    otherwise the folds are written first. ``fold`` limits the read to one fold. Completed reports are reused while
    their trees and stored rows are unchanged. A run over all folds writes the means to ``permutation/means``.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, out_dir)
    fold_store = FeatureStore(
        store if folds_dir is None else TableStore.at(spark, folds_dir)
    )
    if folds_dir is None:
        store_folds(inputs, fold_store)
    evaluate_algorithm = partial(
        _evaluate_saved_models,
        inputs,
        store,
        fold=fold,
        seed=seed,
        held_out=_load_holdout_from_store(fold_store),
    )
    reports = reduce(
        DataFrame.unionByName, map_concurrently(spark, evaluate_algorithm, thresholds)
    )

    means = importance.mean_permutation_importance(reports)
    if fold is None:
        means = store.write(_PERMUTATION_MEANS_PATH, means, ["algorithm"])
    thresholds_df = create_local_dataframe(
        spark, thresholds.items(), "algorithm string, threshold double"
    )
    selection_df = importance.select_by_permutation(
        means.select("algorithm", "feature").join(thresholds_df, "algorithm"), means
    )
    return reports.join(selection_df, ["algorithm", "feature"]).select(
        "algorithm",
        "fold",
        "feature",
        "n_customers",
        "baseline_score",
        "score_diff",
        "mean_diff",
        "kept",
    )
