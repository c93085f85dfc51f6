"""Test Shapley values against a sum over all feature subsets, and calibration against its closed form."""

import math
import tracemalloc
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from riskloom.models import shapley
from riskloom.models.forest import Forest
from riskloom.operators.feature_table import FeatureTable
from riskloom.plans import scoring, submissions
from riskloom.schema import TABLE_COLUMNS
from tests.helpers import make_modified_data_dir, defined_result, to_pandas, query

FEATURES = ("a", "b", "c", "d")


def make_random_trees():
    """Build random trees of depth 0 to 5 with repeated split features, so that some nodes are unreachable."""
    rng, rows = np.random.default_rng(6), []

    def add_subtree(tree, node, depth):
        if depth == 0 or (node and rng.random() < 0.2):
            return rows.append(
                ("shallow", 0, tree, node, "", 0.0, -1, -1, -1, rng.normal())
            )
        children = [2 * node + 1, 2 * node + 2]
        split = (str(rng.choice(FEATURES)), float(rng.integers(0, 3)))
        rows.append(
            ("shallow", 0, tree, node, *split, *children, rng.choice(children), 0.0)
        )
        for child in children:
            add_subtree(tree, child, depth - 1)

    for tree in range(6):
        add_subtree(tree, 0, tree)
    return pd.DataFrame(rows, columns=list(TABLE_COLUMNS["tree_nodes"]))


@pytest.mark.parametrize("n_background", [0, 25])
def test_tree_contributions_match_brute_force_shapley_values(
    spark, n_background, monkeypatch
):
    monkeypatch.setattr(shapley, "_LEAVES_AT_ONCE", 7)
    nodes = make_random_trees()
    values = np.random.default_rng(1).choice([math.nan, -1, 0, 1, math.inf], (31, 4))
    nodes_by_id = {(n.tree_no, n.node_no): n for n in nodes.itertuples()}
    background = list(values[6 : 6 + n_background])

    def select_child(node, row):
        x = row[FEATURES.index(node.feature)]
        return (
            node.missing_node
            if math.isnan(x)
            else node.yes_node if x < node.threshold else node.no_node
        )

    def compute_expectation(row, coalition, tree, node_no, samples):
        node = nodes_by_id[tree, node_no]
        if node.yes_node == -1:
            return node.leaf_value
        total = 0
        for child in (node.yes_node, node.no_node):
            child_samples = [
                sample for sample in samples if select_child(node, sample) == child
            ]
            weight = (
                child == select_child(node, row)
                if node.feature in coalition
                else len(child_samples) / len(samples) if samples else 0.5
            )
            total += weight * compute_expectation(
                row, coalition, tree, child, child_samples
            )
        return total

    def evaluate_coalition(row, *coalition):
        return sum(
            compute_expectation(row, coalition, tree, 0, background)
            for tree in range(6)
        )

    df = spark.createDataFrame(
        pa.table({"customer_id": range(31), **dict(zip(FEATURES, values.T))})
    )
    input_dfs = df.where("customer_id < 6"), df.where(
        f"customer_id BETWEEN 6 AND {5 + n_background}"
    )
    tables = (
        FeatureTable.from_wide(input_df, FEATURES, ["customer_id"])
        for input_df in input_dfs
    )
    explanations = shapley.explain(
        *tables, [Forest.from_nodes("shallow", 0, nodes)]
    ).collect()
    assert len(explanations) == 6 * 4
    for actual in explanations:
        row, other_features = values[actual.customer_id], set(FEATURES) - {
            actual.feature
        }
        subsets = [
            subset for size in range(4) for subset in combinations(other_features, size)
        ]
        gains = [
            (
                evaluate_coalition(row, *subset, actual.feature)
                - evaluate_coalition(row, *subset)
            )
            / math.comb(3, len(subset))
            for subset in subsets
        ]
        assert (actual.contribution, actual.base_value) == pytest.approx(
            (sum(gains) / 4, evaluate_coalition(row)), abs=1e-12
        )


def test_calibration_matches_max_min_formula_and_is_null_without_scores(
    spark, larger_tables, tmp_path, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    not_shallow = pc.field("algorithm") != "shallow"
    data_dir = make_modified_data_dir(
        larger_tables,
        tmp_path / "data",
        validation_scores=lambda table: table.filter(not_shallow),
    )
    actual = to_pandas(submissions.calibrate_predictions(spark, data_dir))
    accepted = (
        defined_result(larger_tables, "ingest_submissions")
        .to_pandas()
        .query("status == 'accepted'")
    )
    assert len(actual) == len(accepted) == len(actual.merge(accepted))
    assert (
        actual["default_probability"].isna() == (actual["algorithm"] == "shallow")
    ).all()

    pooled_scores_sql = """SELECT algorithm, prediction, sum(target)::INT AS events, sum(20 - 19 * target)::INT AS weight
        FROM (SELECT DISTINCT * FROM validation_scores) JOIN train_labels USING (customer_id)
        WHERE NOT isnan(prediction) GROUP BY ALL ORDER BY ALL"""
    for algorithm, rows in (
        query(data_dir, pooled_scores_sql).to_pandas().groupby("algorithm")
    ):
        cum_events, cum_weight = (
            np.append(0, rows[name].cumsum()) for name in ("events", "weight")
        )
        fitted = [
            (
                (cum_events[end:] - cum_events[:end, None])
                / (cum_weight[end:] - cum_weight[:end, None])
            )
            .min(axis=1)
            .max()
            for end in range(1, len(cum_events))
        ]
        calibrated = actual[actual["algorithm"] == algorithm]
        expected = np.interp(calibrated["prediction"], rows["prediction"], fitted)
        np.testing.assert_allclose(
            calibrated["default_probability"], expected, atol=1e-12
        )


@pytest.mark.parametrize("depth", [30, 70])
def test_deep_tree_contributions_are_additive_and_use_bounded_memory(depth):
    rng, rows = np.random.default_rng(8), []
    for node in range(2 * depth + 1):
        if node % 2 or node == 2 * depth:
            rows.append(("shallow", 0, 0, node, "", 0.0, -1, -1, -1, rng.normal()))
        else:
            rows.append(
                (
                    "shallow",
                    0,
                    0,
                    node,
                    FEATURES[node // 2 % 4],
                    node / 400,
                    node + 1,
                    node + 2,
                    node + 1,
                    0.0,
                )
            )
    forest = Forest.from_nodes(
        "shallow", 0, pd.DataFrame(rows, columns=list(TABLE_COLUMNS["tree_nodes"]))
    )
    explainer = shapley._ForestExplainer(forest)
    values = rng.random((1_000, 4))
    explainer.means = explainer.sums(values) / len(values)
    tracemalloc.start()
    contributions, (_, peak_bytes) = (
        explainer.contributions(values),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    np.testing.assert_allclose(
        contributions.sum(axis=1) + explainer.base_value(),
        forest.log_odds(values),
        atol=1e-9,
    )
    assert peak_bytes < 8 * len(values) * depth**2
