"""Test densities, correlations and sketches against brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from riskloom.functions.arithmetic import percent, round_decimals
from riskloom.operators import sketches
from riskloom.operators.correlation import pairwise_correlation
from riskloom.panel import Panel
from riskloom.plans import profile
from riskloom.runtime import create_local_dataframe
from tests.helpers import (
    assert_same_rows,
    defined_result,
    to_pandas,
    read_labelled_statements,
)


def test_density_approximates_exact_kde(spark, portfolio):
    statements = read_labelled_statements(portfolio)
    curves = to_pandas(profile.density_by_target(spark, portfolio)).sort_values(
        "point_no"
    )
    assert set(curves["feature"]) == {"p_2", "b_2", "b_7", "d_39", "r_2"}
    for (feature, target), curve in curves.groupby(["feature", "target"]):
        values = (
            statements.loc[statements["target"] == target, feature]
            .dropna()
            .to_numpy(float)
        )
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        exact = (
            np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / math.sqrt(2 * math.pi)
        )
        assert set(curve["n_values"]) == {len(values)}
        np.testing.assert_allclose(curve["x"], grid, atol=1e-9)
        np.testing.assert_allclose(
            curve["density"], exact, rtol=0.002, atol=1e-5 / bandwidth
        )


def assert_correlations(result, values):
    pairs = to_pandas(result)
    non_null = values.notna().astype(int)
    counts = non_null.T @ non_null
    expected = values.corr()
    assert len(pairs) == values.shape[1] * (values.shape[1] + 1) // 2
    for a, b, n_pairs, correlation in pairs.itertuples(index=False):
        assert a <= b
        assert n_pairs == counts.loc[a, b]
        assert correlation == pytest.approx(
            expected.loc[a, b], abs=1e-9, nan_ok=True
        ), (a, b)


def test_correlation_job_matches_pandas(spark, portfolio, as_if_large):
    values = read_labelled_statements(portfolio)[
        ["p_2", "b_2", "b_7", "d_39", "d_42", "s_3", "r_2", "target"]
    ]
    assert_correlations(
        profile.correlation_matrix(spark, portfolio), values.astype(float)
    )


def test_correlation_with_large_offsets_and_constant_overlaps(spark):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=500)
    sparse_mask = np.arange(500) % 7 == 0
    values = pd.DataFrame(
        {
            "far": 1e6 + noise + rng.normal(size=500),
            "flat_where_rare": np.where(sparse_mask, 0.1, noise),
            "rare": np.where(sparse_mask, noise, np.nan),
            "once": np.where(np.arange(500) == 7, 1.0, np.nan),
        }
    )
    df = create_local_dataframe(
        spark, values, ", ".join(f"{name} double" for name in values)
    )
    assert_correlations(pairwise_correlation(df, list(values)), values)


def test_distinct_estimates_are_accurate_at_low_cardinality(spark, portfolio):
    statements = pd.read_parquet(f"{portfolio}/train_statements.parquet")
    estimates = to_pandas(profile.approx_distinct_profile(spark, portfolio)).query(
        "split == 'train'"
    )
    assert sorted(estimates["column_name"]) == sorted(statements)
    for _, name, n_present, n_distinct in estimates.itertuples(index=False):
        assert n_present == statements[name].count()
        assert n_distinct == pytest.approx(statements[name].nunique(), rel=0.03), name


def assert_edges(edges, values):
    values = np.sort(values[~np.isnan(values)])
    assert list(edges["k"]) == list(range(1, 20))
    assert set(edges["n_values"]) == {len(values)}
    assert np.isin(edges["edge"], values).all()
    assert (
        np.searchsorted(values, edges["edge"], "left")
        <= (edges["k"] / 20 + 0.001) * len(values) + 1
    ).all()
    assert (
        np.searchsorted(values, edges["edge"], "right")
        >= (edges["k"] / 20 - 0.001) * len(values) - 1
    ).all()


def test_edges_job_skips_empty_features(spark, portfolio):
    statements = pd.read_parquet(f"{portfolio}/test_statements.parquet")
    edges = (
        to_pandas(profile.approx_bin_edges(spark, portfolio))
        .query("split == 'test'")
        .sort_values("k")
    )
    assert set(edges["feature"]) == {"p_2", "b_2", "b_7", "d_39", "s_3", "r_2"}
    for feature, rows in edges.groupby("feature"):
        assert_edges(rows, statements[feature].to_numpy(float))


def test_sketches_stay_accurate_when_many_are_merged(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_BRANCH", 3)
    size = 1_000_000
    df = spark.range(0, size, 1, 20).selectExpr(
        "id AS statement_id", "0 AS customer_id", "0 AS s_2", "sqrt(id) AS x"
    )
    edges = to_pandas(sketches.approximate_edges(Panel.of(df, categorical=())))
    assert_edges(edges.sort_values("k"), np.sqrt(np.arange(size)))
    assert sketches.approximate_distinct(
        df.select("x")
    ).first().n_distinct == pytest.approx(size, rel=0.03)


@pytest.mark.parametrize("size", [1_000, 1_600, 50_000])
def test_distinct_estimate_ignores_duplicates_and_order(spark, size):
    unique_df = spark.range(0, size, 1, 1)
    duplicated_df = unique_df.union(unique_df).repartition(5)
    assert (
        sketches.approximate_distinct(unique_df).first()[-1]
        == sketches.approximate_distinct(duplicated_df).first()[-1]
    )


def test_profile_report_stores_every_table(spark, portfolio, tmp_path):
    profile.profile_report(spark, portfolio, str(tmp_path))
    assert len(list(tmp_path.glob("profile/*/_SUCCESS"))) == 11
    stored = spark.read.parquet(str(tmp_path / "profile" / "target_distribution"))
    assert_same_rows(stored, defined_result(portfolio, "target_distribution"))


def test_rounding_rules(spark):
    half_even_percents = [
        percent(lit(numerator), lit(20_000), 2) for numerator in (203, 205)
    ]
    decimals = [
        round_decimals(lit(value), 2) for value in (0.125, -0.125, 1e300, -math.inf)
    ]
    rounded = spark.range(1).select(*half_even_percents, *decimals).first()
    assert tuple(rounded) == (1.02, 1.02, 0.13, -0.13, 1e300, -math.inf)
