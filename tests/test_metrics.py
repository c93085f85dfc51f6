"""Test the exact and approximate rank metrics and the data splits used for evaluation."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from riskloom.models.evaluator import RankMetricEvaluator
from riskloom.operators import splits
from riskloom.operators.metrics import (
    approximate_rank_metric,
    confusion_matrix,
    rank_metric,
)
from riskloom.plans import evaluation
from riskloom.runtime import create_local_dataframe
from tests.helpers import (
    defined_result,
    to_pandas,
    rank_metric_from_scores,
    rank_metric_from_targets,
)

SCORES_SCHEMA = "name string, customer_id string, target int, prediction double"


@pytest.fixture(scope="module")
def random_scores():
    rng = np.random.default_rng(1)
    risk = rng.normal(size=6000)
    labels = pd.DataFrame(
        {"customer_id": [f"c{number}" for number in range(6000)], "target": risk > 0.6}
    )
    noisy = risk + rng.normal(size=6000)
    variants = {
        "distinct": noisy,
        "tied": noisy.round(),
        "constant": 0.5,
        "crowded": 0.5 + noisy * 1e-12,
    }
    scores = [
        labels.assign(name=name, prediction=values) for name, values in variants.items()
    ]
    return pd.concat([*scores, scores[0].head(30).assign(name="few")]).astype(
        {"target": "int32"}
    )


def test_rank_metric_matches_hand_computed_values(spark):
    expected = {
        "1101001000": (1 / 2, 955 / 31, 191 / 315),
        "1111000000": (1, 1575 / 31, 1),
        "0000001111": (0, -2145 / 31, -143 / 105),
        "10": (0, 20 / 21, 1),
        "11": (None, None, None),
        "0": (None, None, None),
    }
    rows = [
        (name, f"c{rank}", int(label), -float(rank))
        for name in expected
        for rank, label in enumerate(name)
    ]
    for row in rank_metric(
        create_local_dataframe(spark, rows, SCORES_SCHEMA), ["name"]
    ).collect():
        assert (
            row.capture_rate,
            row.weighted_gini,
            row.normalized_gini,
        ) == pytest.approx(expected.pop(row.name))
    assert not expected


def test_rank_metric_matches_brute_force_across_blocks(
    spark, random_scores, as_if_large
):
    actual = dict(
        rank_metric(
            create_local_dataframe(spark, random_scores, SCORES_SCHEMA), ["name"]
        )
        .select("name", "metric")
        .collect()
    )
    assert actual == pytest.approx(
        {
            name: rank_metric_from_scores(scores)
            for name, scores in random_scores.groupby("name")
        }
    )


def test_approximate_bounds_are_valid_and_tight(spark, random_scores):
    bounds = to_pandas(
        approximate_rank_metric(
            create_local_dataframe(spark, random_scores, SCORES_SCHEMA), ["name"]
        )
    ).set_index("name")
    for name, scores in random_scores.groupby("name"):
        worst, best = (
            rank_metric_from_targets(
                scores.sort_values(
                    ["prediction", "target"], ascending=[False, negatives_first]
                )["target"]
            )
            for negatives_first in (True, False)
        )
        low, estimate, high = bounds.loc[name, ["metric_low", "metric", "metric_high"]]
        assert worst - 0.005 <= low <= worst <= best <= high <= best + 0.005
        assert low <= estimate <= high


def test_approximate_job_bounds_contain_exact_metric(spark, portfolio):
    exact = defined_result(portfolio, "rank_metric").to_pandas()
    joined = exact.merge(
        to_pandas(evaluation.approx_rank_metric(spark, portfolio)),
        on=["algorithm", "n_defaults", "n_paid"],
    )
    assert len(joined) == 3
    assert joined["metric_x"].between(joined["metric_low"], joined["metric_high"]).all()


def test_evaluator_reads_probability_vectors(spark, random_scores):
    scores = random_scores.query("name == 'few'")
    probability = array_to_vector(array(1 - col("prediction"), "prediction"))
    predictions = create_local_dataframe(spark, scores, SCORES_SCHEMA).withColumn(
        "probability", probability
    )
    assert RankMetricEvaluator().evaluate(predictions) == pytest.approx(
        rank_metric_from_scores(scores)
    )


def test_prediction_at_threshold_is_classified_as_non_default(spark):
    counts = confusion_matrix(
        create_local_dataframe(
            spark, [("", "a", 1, 0.5), ("", "b", 1, 0.51)], SCORES_SCHEMA
        )
    )
    assert sorted(map(tuple, counts.collect())) == [
        (0, 0, 0),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 1),
    ]


@pytest.mark.parametrize("n_customers, n_held_out", [(0, 0), (1, 1), (15, 3), (16, 4)])
def test_holdout_size_is_rounded_up_exactly(spark, n_customers, n_held_out):
    customers = spark.range(n_customers).selectExpr(
        "string(id) AS customer_id", "int(id % 4 = 0) AS target"
    )
    flags = to_pandas(splits.add_holdout_flags(customers))
    assert (
        flags["plain_holdout"].sum() == flags["stratified_holdout"].sum() == n_held_out
    )
