"""Test decision-tree bins against exhaustive search, and the saved pipeline against its tables and Newton's method."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.functions.vectorized import find_unrounded_edges, rounded
from riskloom.operators import binning
from riskloom.operators.binning import PrebinningRule
from riskloom.operators.feature_table import FeatureTable
from riskloom.plans import scoring
from riskloom.runtime import create_local_dataframe
from tests.helpers import to_pandas
from tests.test_binning import FINE_BINS_SCHEMA, enumerate_allowed_merges


def brute_force_leaf_starts(values, targets, n_customers):
    """Return the minimum value in each tree leaf, evaluating every split with exact rational arithmetic."""

    def impurity(labels):
        return Fraction(int(labels.sum()) * int((1 - labels).sum()), len(labels))

    splits = {
        cut: (targets[values < cut], targets[values >= cut])
        for cut in np.unique(values)
    }
    candidates = [
        (sum(map(impurity, children)), cut)
        for cut, children in splits.items()
        if 20 * min(map(len, children)) >= n_customers
    ]
    if not candidates or min(candidates)[0] >= impurity(targets):
        return [values.min()] if len(values) else []
    left_mask = values < min(candidates)[1]
    return [
        start
        for mask in (left_mask, ~left_mask)
        for start in brute_force_leaf_starts(values[mask], targets[mask], n_customers)
    ]


@pytest.fixture(scope="module")
def columns():
    """Generate synthetic features. The default rate jumps at ``planted`` = 0.625, midway between two 5% quantile cuts."""
    rng = np.random.default_rng(8)
    signal = np.arange(600) / 600
    target = (rng.random(600) < np.where(signal < 0.625, 0.02, 0.98)).astype(np.int32)
    edge_cases = np.where(
        target & (rng.random(600) < 0.4),
        math.inf,
        rng.choice([math.nan, -math.inf, -0.0, 0.0, 1e300], 600),
    )
    features = {
        "planted": signal,
        "noise": rng.normal(size=600),
        "tied": rng.integers(0, 30, 600) * 1.0,
        "odd": edge_cases,
    }
    features |= {"constant": np.ones(600), "absent": np.full(600, math.nan)}
    return features, {
        "customer_id": np.arange(600),
        "target": target,
        "fold": np.arange(600, dtype=np.int32) % 3,
    }


@pytest.fixture(scope="module")
def table(spark, columns):
    return FeatureTable.from_wide(
        spark.createDataFrame(pa.table(columns[0] | columns[1])), *map(list, columns)
    )


def test_only_unsampled_tree_recovers_true_threshold(table):
    def compute_error(rule):
        return (
            (
                to_pandas(binning.fit_bins(table.select(["planted"]), rule=rule))[
                    "lower_edge"
                ]
                - 0.625
            )
            .abs()
            .min()
        )

    assert compute_error(PrebinningRule("tree")) == 0
    assert (
        0
        < compute_error(PrebinningRule("tree", sample_rows=150))
        < 0.02
        < compute_error(PrebinningRule("quantile"))
    )


def test_per_fold_quantiles_remain_exact_for_large_inputs(table, columns, as_if_large):
    exact, sampled = (
        PrebinningRule(sample_rows=n_rows).cuts(table.select(["noise"]), [0, 2])[:, 0]
        for n_rows in (None, 90)
    )
    for fold, actual in zip([0, 2], exact):
        np.testing.assert_array_equal(
            actual, np.sort(columns[0]["noise"][columns[1]["fold"] != fold])[20::20]
        )
    assert 0 < np.abs(exact - sampled).mean() < 0.3


def test_merge_breaks_ties_by_fewest_bins_then_earliest_cuts(spark):
    rng = np.random.default_rng(1)
    features = {
        f"x{number}": rng.integers(0, 3, (rng.integers(1, 8), 2)) + [0, 1]
        for number in range(200)
    }
    rows = [
        (0, x, False, float(i), *map(int, pair))
        for x, counts in features.items()
        for i, pair in enumerate(counts)
    ]
    merged = to_pandas(
        binning.merge_fine_bins(
            create_local_dataframe(spark, rows, FINE_BINS_SCHEMA), turn_advantage=1.0
        )
    )
    actual_starts = merged.groupby(["feature", "bin_no"])["prebin_no"].min()
    n_tied = 0
    for name, counts in features.items():
        peaks, valleys = (
            enumerate_allowed_merges(counts, counts.sum(axis=0), trend)
            for trend in ("peak", "valley")
        )
        merges = peaks | valleys or {(0,): 0}
        tied = [
            starts
            for starts, iv in merges.items()
            if iv >= max(merges.values()) - 1e-12
        ]
        assert tuple(actual_starts[name]) == min(
            tied, key=lambda starts: (len(starts), starts)
        )
        n_tied += len(tied) > 1
    assert n_tied > 20


@given(
    st.floats(-1e7, 1e7)
    | st.floats(-1e-8, 1e-8)
    | st.sampled_from([2.0**-10, -(2.0**-10), 1e300])
)
def test_unrounded_edges_preserve_bin_assignment(value):
    edge = rounded(np.array([value]), 9)
    raw_edge = find_unrounded_edges(edge, 9)
    assert raw_edge <= value and rounded(
        np.nextafter(raw_edge, -math.inf), 9
    ) < edge <= rounded(raw_edge, 9)
