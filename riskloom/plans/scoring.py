"""Scoring jobs for the saved models. Only the features that the models require are computed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, lit, struct

from riskloom.models.forest import load_forests, staged_log_loss
from riskloom.models.scorecard import ALGORITHM, load_scorecards
from riskloom.models.scoring import FoldModel, get_required_features, score, score_blend
from riskloom.models.shapley import explain
from riskloom.operators.blending import STANDARD_BLEND, Member, rows_of_members
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.history import history_table, latest_table, resolve_features
from riskloom.panel import Panel
from riskloom.runtime import collect_small
from riskloom.sources.inputs import Inputs
from riskloom.sources.predictions import write_predictions
from riskloom.sources.store import TableStore

__all__ = [
    "score_saved_trees",
    "score_saved_scorecard_history",
    "score_saved_scorecard_latest",
    "score_saved_blend",
    "explain_predictions",
    "loss_by_round",
]


def score_saved_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all test customers with every saved tree model, and write one prediction file per model."""
    inputs = Inputs(spark, data_dir)
    panel = inputs.panel("test")
    resolve_features(
        panel, collect_small(inputs.tree_inputs(), "the list of tree inputs")["feature"]
    )
    forests = load_forests(inputs.tree_nodes())
    predictions_df = score(
        history_table(panel, get_required_features(forests)), forests
    )
    return write_predictions(
        TableStore.at(spark, out_dir),
        "predictions/trees",
        predictions_df,
        ["algorithm", "fold"],
    )


def _score_saved_scorecard(
    inputs: Inputs,
    out_dir: str | None,
    name: str,
    build_features: Callable[[Panel, Sequence[str]], FeatureTable],
) -> DataFrame:
    scorecards = load_scorecards(
        inputs.scorecard_bins(name), inputs.scorecard_weights(name)
    )
    predictions_df = score(
        build_features(inputs.panel("test"), get_required_features(scorecards)),
        scorecards,
    )
    store = TableStore.at(inputs.spark, out_dir)
    return write_predictions(
        store, f"predictions/{name}_scorecard", predictions_df, ["fold"]
    )


def score_saved_scorecard_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all test customers with the saved history scorecard, and write one prediction file per fold."""
    return _score_saved_scorecard(
        Inputs(spark, data_dir), out_dir, "history", history_table
    )


def score_saved_scorecard_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each test customer's latest statement with the saved scorecard, and write one file per fold."""
    return _score_saved_scorecard(
        Inputs(spark, data_dir), out_dir, "latest", latest_table
    )


def load_blend_members(
    inputs: Inputs, members: Sequence[tuple[str, int, float]]
) -> tuple[list[FoldModel], list[float]]:
    """Return the saved models and the weights for a blend's (algorithm, fold, weight) members."""
    members = [Member(*member) for member in members]
    coefficients_df = inputs.scorecard_weights("history").withColumn(
        "algorithm", lit(ALGORITHM)
    )
    forests = load_forests(rows_of_members(inputs.tree_nodes(), members))
    scorecards = load_scorecards(
        inputs.scorecard_bins("history"), rows_of_members(coefficients_df, members)
    )
    models_by_key = {
        (model.algorithm, model.fold): model for model in (*forests, *scorecards)
    }
    if missing_members := [
        member
        for member in members
        if (member.algorithm, member.fold) not in models_by_key
    ]:
        raise ValueError(f"there is no saved model for {missing_members}")
    return [models_by_key[member.algorithm, member.fold] for member in members], [
        member.weight for member in members
    ]


def score_saved_blend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    members: Sequence[tuple[str, int, float]] = STANDARD_BLEND,
) -> DataFrame:
    """Score all test customers with a blend of saved (algorithm, fold, weight) models, and write the submission.

    The 'logistic' members are folds of the history scorecard. Features are computed once for all members.
    """
    inputs = Inputs(spark, data_dir)
    models, weights = load_blend_members(inputs, members)
    blended_df = score_blend(
        history_table(inputs.panel("test"), get_required_features(models)),
        models,
        weights,
    )
    return write_predictions(
        TableStore.at(spark, out_dir), "predictions/blend", blended_df
    )


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    members: Sequence[tuple[str, int, float]] = STANDARD_BLEND,
) -> DataFrame:
    """Decompose each test customer's log-odds into exact per-feature Shapley values for each saved blend member.

    All train customers, labelled or not, form the background dataset used to marginalize out features. If the blend
    has several folds of one algorithm, the result also includes a ``fold`` column.
    """
    inputs = Inputs(spark, data_dir)
    models, _ = load_blend_members(inputs, members)
    test, train = (
        history_table(inputs.panel(split), get_required_features(models))
        for split in ("test", "train")
    )
    shapley_df = explain(test, train, models)
    return (
        shapley_df.drop("fold")
        if len({model.algorithm for model in models}) == len(models)
        else shapley_df
    )


def loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved tree model's validation log loss per boosting round, and flag the early stopping round."""
    inputs = Inputs(spark, data_dir)
    forests = load_forests(inputs.tree_nodes())
    folds_df = inputs.saved_folds(*{forest.algorithm for forest in forests})
    models_agg = collect_list(struct("algorithm", "fold")).alias("models")
    customers_df = folds_df.groupBy("customer_id", "target").agg(models_agg)
    table = history_table(
        inputs.panel("train"), get_required_features(forests), customers_df
    )
    return staged_log_loss(
        table.with_rows(table.rows.select("target", "values", inline("models"))),
        forests,
    )
