"""Tests for tree scoring and permutation importance."""

import math

import numpy as np
import pandas as pd
import pytest
from riskloom.models.forest import Forest, load_forests
from riskloom.models.scoring import score
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.history import history_table
from riskloom.plans import importance
from riskloom.runtime import create_local_dataframe
from riskloom.schema import TABLE_COLUMNS
from riskloom.sources.inputs import Inputs
from tests.helpers import to_pandas, rank_metric_from_scores

FEATURES = ("a", "b", "c")
EDGE_CASE_VALUES = [math.nan, -math.inf, math.inf, -1.0, 0.0, 1.0, 2.0]


@pytest.fixture(scope="module")
def nodes():
    """Return the nodes of random trees of varying depth. The first tree is a single leaf."""
    rng, rows = np.random.default_rng(2), []

    def build_subtree(tree_no, node_no, depth):
        if depth == 0 or (node_no and rng.random() < 0.2):
            rows.append(
                (
                    "shallow",
                    0,
                    tree_no,
                    node_no,
                    "",
                    0.0,
                    -1,
                    -1,
                    -1,
                    rng.integers(-64, 64) / 64,
                )
            )
            return
        yes_node = 2 * node_no + 2
        no_node = 2 * node_no + 1
        split = str(rng.choice(FEATURES)), float(rng.integers(-1, 3))
        rows.append(
            (
                "shallow",
                0,
                tree_no,
                node_no,
                *split,
                yes_node,
                no_node,
                rng.choice([yes_node, no_node]),
                0.0,
            )
        )
        build_subtree(tree_no, yes_node, depth - 1)
        build_subtree(tree_no, no_node, depth - 1)

    for tree_no in range(8):
        build_subtree(tree_no, 0, tree_no)
    return pd.DataFrame(rows, columns=list(TABLE_COLUMNS["tree_nodes"])).sample(
        frac=1, random_state=0
    )


@pytest.fixture(scope="module")
def customers():
    rng = np.random.default_rng(4)
    features_pdf = pd.DataFrame(
        rng.choice(EDGE_CASE_VALUES, (300, 3)), columns=FEATURES
    )
    is_risky = (
        features_pdf["a"].isna()
        | (features_pdf["b"] == -math.inf)
        | (features_pdf["c"] > 1)
    )
    return features_pdf.assign(
        customer_id=[f"c{index:03d}" for index in features_pdf.index],
        id_order=features_pdf.index,
        fold=features_pdf.index % 5,
        target=(is_risky ^ (rng.random(300) < 0.2)).astype(int),
    )


@pytest.fixture(scope="module")
def table(spark, customers):
    schema = "customer_id string, id_order bigint, fold int, target int, a double, b double, c double"
    df = create_local_dataframe(spark, customers, schema)
    return FeatureTable.from_wide(df, FEATURES, df.columns[:4])


def predict_by_traversal(nodes, values):
    """Compute reference log-odds for each row by traversing every tree node by node."""
    nodes_by_key = {(node.tree_no, node.node_no): node for node in nodes.itertuples()}

    def get_leaf_value(row, tree_no, node_no=0):
        node = nodes_by_key[tree_no, node_no]
        if node.yes_node == -1:
            return node.leaf_value
        feature_value = row[FEATURES.index(node.feature)]
        non_missing_child = (
            node.yes_node if feature_value < node.threshold else node.no_node
        )
        return get_leaf_value(
            row,
            tree_no,
            node.missing_node if math.isnan(feature_value) else non_missing_child,
        )

    return np.array(
        [
            sum(get_leaf_value(row, tree_no) for tree_no in set(nodes["tree_no"]))
            for row in values
        ]
    )


def replace_column(replacements, values, column_index):
    return np.where(np.arange(values.shape[1]) == column_index, replacements, values)


def test_log_odds_and_swap_effects_match_tree_traversal(nodes, customers):
    forest = Forest.from_nodes("shallow", 0, nodes)
    values = customers[list(FEATURES)].to_numpy()
    np.testing.assert_array_equal(
        forest.log_odds(values), predict_by_traversal(nodes, values)
    )
    for column_index, effect in enumerate(forest.swap_effects(values, values[::-1]).T):
        expected_log_odds = predict_by_traversal(
            nodes, replace_column(values[::-1], values, column_index)
        )
        np.testing.assert_array_equal(
            forest.log_odds(values) + effect, expected_log_odds
        )


def test_rejects_reference_to_nonexistent_node(nodes):
    with pytest.raises(ValueError, match="does not exist"):
        Forest.from_nodes("shallow", 0, nodes[nodes["node_no"] != 1])


@pytest.mark.parametrize("algorithm", ["shallow", "large_leaf"])
def test_permutation_job_resumes_after_a_single_fold(
    spark, tables, tmp_path, algorithm
):
    job = getattr(importance, f"permutation_importance_{algorithm}")
    fold_pdf = to_pandas(job(spark, tables, str(tmp_path), fold=2))
    fold_files = set(tmp_path.rglob("*.parquet"))
    all_folds_pdf = to_pandas(job(spark, tables, str(tmp_path)))
    assert fold_files < set(tmp_path.rglob("*.parquet"))
    assert len(all_folds_pdf) == 5 * len(fold_pdf)

    inputs = Inputs(spark, tables)
    forests = load_forests(
        inputs.table("tree_nodes").where(f"algorithm = '{algorithm}' AND fold = 2")
    )
    fold_assignments_df = inputs.saved_folds(algorithm).drop("algorithm")
    held_out = history_table(
        inputs.panel("train"), forests[0].features, fold_assignments_df
    )
    np.testing.assert_allclose(
        fold_pdf["baseline_score"],
        rank_metric_from_scores(
            to_pandas(score(held_out, forests, held_out_only=True))
        ),
    )
    assert (
        fold_pdf["score_diff"][~fold_pdf["feature"].isin(forests[0].features)] == 0
    ).all()
