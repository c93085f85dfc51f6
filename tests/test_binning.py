"""Test fitted bins against an exhaustive search, and saved bins against hand-computed values."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from riskloom.models.bins import BinLookup, collect_bin_starts
from riskloom.operators import binning, quantiles
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.history import history_table
from riskloom.plans import binning as jobs
from riskloom.runtime import create_local_dataframe
from riskloom.schema import SchemaError
from riskloom.sources.inputs import Inputs
from tests.helpers import assert_same_rows, to_pandas, read_labelled_statements, query

FINE_BINS_SCHEMA = "fold int, feature string, is_code boolean, lowest double, n_events bigint, n_non_events bigint"
BINS_SCHEMA = "feature string, bin_no int, lower_edge double, levels array<int>, woe double, event_rate double"


def reference_information_value(counts, totals):
    event_share, non_event_share = (counts[counts.all(axis=1)] / totals).T
    return (
        (non_event_share - event_share) * np.log(non_event_share / event_share)
    ).sum()


def follows_trend(rates, trend):
    directions = [
        sign
        for sign, _ in itertools.groupby(
            sign for sign in np.sign(np.diff(rates)) if sign
        )
    ]
    pattern = {
        "ascending": [1],
        "descending": [-1],
        "peak": [1, -1],
        "valley": [-1, 1],
    }[trend]
    return directions in ([], pattern[:1], pattern[1:], pattern)


def enumerate_allowed_merges(counts, totals, trend):
    """Return the information value of each valid merge of (events, non-events) rows, keyed by bin start indices."""
    merges = {}
    for n_cuts in range(len(counts)):
        for cuts in itertools.combinations(range(1, len(counts)), n_cuts):
            merged = np.add.reduceat(counts, (0, *cuts))
            sizes = merged.sum(axis=1)
            if (
                merged.all()
                and 20 * sizes.min() >= totals.sum()
                and follows_trend(merged[:, 0] / sizes, trend)
            ):
                merges[(0, *cuts)] = reference_information_value(merged, totals)
    return merges


@pytest.fixture(scope="module")
def latest(portfolio):
    return (
        read_labelled_statements(portfolio)
        .sort_values(["s_2", "statement_id"])
        .groupby("customer_id")
        .tail(1)
    )


def test_woe_matches_hand_computed_values(spark):
    counts = [(0.0, 5, 40), (1.0, 8, 25), (2.0, 10, 5), (None, 2, 5)]
    fine_bins = create_local_dataframe(
        spark, [(0, "x", False, *row) for row in counts], FINE_BINS_SCHEMA
    )
    table = to_pandas(
        binning.build_bin_table(binning.number_fine_bins(fine_bins))
    ).sort_values("bin_no")
    np.testing.assert_allclose(
        table["woe"], [-0.182322, 0.980829, 0.040822, -1.791759], atol=1e-6
    )
    np.testing.assert_array_equal(table["upper_edge"], [math.nan, 1, 2, math.nan])
    assert table["iv"].sum() == pytest.approx(0.927171, abs=1e-6)


def test_merges_high_cardinality_categories(spark):
    rows = [(0, "x", True, float(code), code, 100 - code) for code in range(100)]
    table = to_pandas(
        binning.build_bin_table(
            binning.merge_fine_bins(
                create_local_dataframe(spark, rows, FINE_BINS_SCHEMA)
            )
        )
    )
    assert [len(levels) for levels in table["levels"]] == [5] * 20


def test_numeric_bins_satisfy_constraints(spark, portfolio, latest):
    bins = to_pandas(jobs.bin_numeric(spark, portfolio)).sort_values("bin_no")
    for feature, table in bins.groupby("feature"):
        intervals = table[table["bin_no"] >= 0].fillna(
            {"lower_edge": -math.inf, "upper_edge": math.inf}
        )
        assert table["n_customers"].sum() == len(latest)
        for row in intervals.itertuples():
            targets = latest["target"][
                latest[feature]
                .astype(float)
                .between(row.lower_edge, row.upper_edge, "left")
            ]
            assert (len(targets), targets.sum()) == (row.n_customers, row.n_events)
            assert len(intervals) == 1 or (
                0 < row.event_rate < 1 and 20 * row.n_customers >= len(latest)
            )
        assert follows_trend(intervals["event_rate"], "peak") or follows_trend(
            intervals["event_rate"], "valley"
        )

    trends = to_pandas(jobs.optimal_bin_trends(spark, portfolio))
    assert trends.query("feature == 'd_42'")["run_starts"].isna().all()
    monotonic_iv = (
        trends.query("trend in ('ascending', 'descending')")
        .groupby("feature")["best_iv"]
        .max()
        .dropna()
    )
    assert (
        bins.groupby("feature")["iv"].sum()[monotonic_iv.index] >= monotonic_iv - 1e-12
    ).all()


def test_exact_and_sampled_bins_retain_95_percent_of_best_monotonic_iv(
    spark, larger_tables
):
    trends = to_pandas(jobs.optimal_bin_trends(spark, larger_tables))
    best_iv = (
        trends.query("trend in ('ascending', 'descending')")
        .groupby("feature")["best_iv"]
        .max()
        .sum()
    )
    rules = {}, {"prebins": "tree"}, {"prebins": "quantile", "sample_rows": 250}
    exact_iv, *other_ivs = (
        to_pandas(jobs.bin_numeric(spark, larger_tables, **rule))["iv"].sum()
        for rule in rules
    )
    assert exact_iv > max(other_ivs) and min(other_ivs) >= 0.95 * best_iv


def test_bracketed_exact_cuts_handle_ties_and_non_finite_values(spark, as_if_large):
    rng = np.random.default_rng(3)
    edge_cases = rng.choice([math.nan, -math.inf, math.inf, -0.0, 0.0, 1e300], 900)
    columns = {
        "a": rng.normal(size=900),
        "b": rng.integers(0, 3, 900) * 1.0,
        "c": edge_cases,
        "d": np.full(900, math.inf),
    }
    df = spark.createDataFrame(
        pa.table(
            columns | {"customer_id": np.arange(900), "target": np.arange(900) % 2}
        )
    )
    (cuts,) = quantiles.compute_exact_cuts(
        FeatureTable.from_wide(df, list(columns), ["customer_id", "target"]), 20
    )
    for actual, values in zip(cuts, columns.values()):
        finite = np.sort(values[np.isfinite(values)])
        np.testing.assert_array_equal(
            actual,
            finite[np.arange(1, 20) * len(finite) // 20] if len(finite) else math.nan,
        )


def test_categorical_bins_match_exhaustive_search(spark, portfolio, latest):
    totals = np.array([latest["target"].sum(), (1 - latest["target"]).sum()])
    codes = to_pandas(jobs.bin_categorical(spark, portfolio)).eval(
        "rate = n_events / (n_events + n_non_events)"
    )
    assert codes["feature"].nunique() == 11
    for feature, rows in codes.sort_values(["rate", "code"]).groupby("feature"):
        counts = rows[["n_events", "n_non_events"]].to_numpy()
        assert list(counts[:, 0]) == list(
            latest.groupby(feature)["target"].sum()[rows["code"]]
        )
        best_iv = max(enumerate_allowed_merges(counts, totals, "ascending").values())
        missing_iv = reference_information_value(
            (totals - counts.sum(axis=0))[None], totals
        )
        np.testing.assert_allclose(rows["feature_iv"], best_iv + missing_iv, atol=1e-12)
        assert rows["bin_no"].is_monotonic_increasing


def test_fold_bins_exclude_held_out_customers(spark, portfolio):
    inputs = Inputs(spark, portfolio)
    names = ["p_2_mean", "d_39_last_last_div_first", "b_38_last"]
    table = history_table(
        inputs.panel("train"), names, inputs.saved_folds("shallow")
    ).checkpoint()
    fold_bins = binning.fit_bins(table, ["b_38_last"], [0, 3]).where("fold = 3")
    train_only_bins = binning.fit_bins(
        table.with_rows(table.rows.where("fold <> 3")), ["b_38_last"]
    )
    assert_same_rows(
        *(bins.drop("fold", "levels") for bins in (fold_bins, train_only_bins))
    )


def test_information_value_detects_synthetic_signal(spark, portfolio, tmp_path):
    iv_table = (
        to_pandas(jobs.information_value(spark, portfolio, str(tmp_path)))
        .sort_values("iv_rank")
        .set_index("feature")
    )
    edges = to_pandas(spark.read.parquet(str(tmp_path / "bins/history"))).query(
        "feature == 'p_2_max'"
    )["lower_edge"]
    customers = (
        read_labelled_statements(portfolio)
        .groupby("customer_id")[["p_2", "target"]]
        .max()
    )
    bins = np.where(
        customers["p_2"].isna(),
        -1,
        np.digitize(customers["p_2"].astype(float), sorted(edges.dropna())),
    )
    counts = (
        customers.assign(paid=1 - customers["target"])
        .groupby(bins)[["target", "paid"]]
        .sum()
        .to_numpy()
    )
    assert iv_table.loc["p_2_max", "information_value"] == pytest.approx(
        reference_information_value(counts, counts.sum(axis=0))
    )
    assert len(iv_table) == 1 + 22 * 7 + 8 * 11
    assert iv_table.index[0].startswith("p_2_")
    assert not iv_table.loc["d_42_mean", "selected"]


def test_bin_lookup_handles_edges_infinities_and_categories(spark):
    rows = [
        ("amount", 0, -math.inf, [], 0.5, 0.1),
        ("amount", 1, 2.0, [], -0.5, 0.4),
        ("code", 0, -math.inf, [5, -1], 1.0, 0.2),
        ("code", 1, -math.inf, [2], -1.0, 0.6),
        ("empty", -1, None, [], 0.3, 0.3),
    ]
    starts = collect_bin_starts(create_local_dataframe(spark, rows, BINS_SCHEMA))
    values = np.array(
        [[-math.inf, -1, 0], [1.99, 2, 0], [2, 3, 0], [math.inf, -7, 0], [math.nan] * 3]
    )
    lookup = BinLookup.of(starts)
    assert lookup.look_up(values, "bin_no")[:, :2].T.tolist() == [
        [0, 0, 1, 1, -1],
        [0, 1, -2, -2, -1],
    ]
    assert lookup.look_up(values).T.tolist() == [
        [0.5, 0.5, -0.5, -0.5, 0],
        [1, -1, 0, 0, 0],
        [0] * 5,
    ]
    with pytest.raises(SchemaError, match="no bins for other"):
        BinLookup.of(starts, ["amount", "other"])


def test_bin_transform_assigns_unique_label_per_bin(spark, tables):
    binned = to_pandas(jobs.bin_transform(spark, tables))
    assert binned["bin_label"].notna().all()
    assert binned.groupby(["feature", "bin_no"])["bin_label"].nunique().max() == 1
    assert binned.groupby(["feature", "bin_label"])["bin_no"].nunique().max() == 1

    statements = query(
        tables, "FROM test_statements ORDER BY s_2, statement_id"
    ).to_pandas()
    latest_statements = (
        statements.groupby("customer_id").tail(1).drop(columns=["statement_id", "s_2"])
    )
    values = latest_statements.melt("customer_id", var_name="feature", value_name="x")
    saved_bins = query(
        tables, "FROM scorecard_bins WHERE scorecard = 'latest'"
    ).to_pandas()
    joined = binned.merge(values).merge(
        saved_bins, "left", ["feature", "bin_no", "event_rate"]
    )
    assert len(joined) == len(values)
    assert (joined["x"].isna() == (joined["bin_no"] == -1)).all()
    for row in joined.query("bin_no >= 0").itertuples():
        assert (
            row.x in row.levels
            if len(row.levels)
            else row.lower_edge <= row.x < row.upper_edge
        )
