"""Test history features against hand-computed values."""

import math
from datetime import date, datetime

import pytest

from riskloom.functions.history import HistoryFeatureConfig
from riskloom.operators import gather
from riskloom.operators.encoding import DummyEncoding
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.history import (
    build_history_catalogue,
    build_wide_history_table,
    history_table,
    latest_table,
)
from riskloom.panel import Panel
from riskloom.plans import features as jobs
from riskloom.runtime import create_local_dataframe
from riskloom.schema import SchemaError
from riskloom.sources.inputs import Inputs
from tests.helpers import get_physical_plan

HISTORIES = {
    "full": list(range(1, 14)),
    "zero base": [-0.0, 0, 0, 2, 4, 6],
    "missing ends": [None, 2, math.nan],
    "single": [5],
    "one too long": list(range(14)),
    "empty": [None, None],
}

EXPECTED = {
    "s_2_count": [13, 6, 3, 1, 14, 2],
    "x_first": [1, 0, 2, 5, 0, None],
    "x_last": [13, 6, 2, 5, 13, None],
    "x_mean": [7, 2, 2, 5, 6.5, None],
    "x_std": [3.894440, 2.529822, None, None, 4.183300, None],
    "x_median": [7, 1, 2, 5, 6.5, None],
    "x_diff1": [1, 2, None, None, 1, None],
    "x_lag1": [12, 4, 2, None, 12, None],
    "x_lag11": [2, None, None, None, 2, None],
    "x_mean_last_3m": [12, 4, 2, None, 12, None],
    "x_mean_3m_before_last_3m": [9, 0, None, None, 9, None],
    "x_mean_6m_before_last_6m": [4.5, None, None, None, 4.5, None],
    "x_inc_6m_3m": [1 / 3, None, None, None, 1 / 3, None],
    "x_inc_12m_6m": [4 / 3, None, None, None, 4 / 3, None],
    "x_inc_last3m_first3m": [5, None, None, None, None, None],
    "x_last_last_sub_first": [12, 6, 0, 0, 13, None],
    "x_last_last_div_first": [13, math.inf, 1, 1, math.inf, None],
}


@pytest.fixture(scope="module")
def panel(spark):
    rows = [
        (
            name,
            date(2023 + step // 6, 1 + 2 * (step % 6), 1),
            100 * customer_index - step,
            value,
        )
        for customer_index, (name, values) in enumerate(HISTORIES.items())
        for step, value in enumerate(values)
    ]
    shuffled_with_duplicates = rows[::-2] + rows[::3] + rows[-2::-2]
    schema = "customer_id string, s_2 date, statement_id bigint, x double"
    return Panel.of(
        create_local_dataframe(spark, shuffled_with_duplicates, schema), categorical=()
    )


def collect_by_customer(table):
    return {row["customer_id"]: row for row in table.wide().toArrow().to_pylist()}


@pytest.mark.parametrize("max_gathered_rows", [1000, 0], ids=["gathered", "in pieces"])
def test_history_features_match_hand_computed_values(
    panel, monkeypatch, max_gathered_rows
):
    monkeypatch.setattr(gather, "MAX_GATHERED_ROWS", max_gathered_rows)
    monkeypatch.setattr(gather, "PIECE_ROWS", 3)
    features = collect_by_customer(history_table(panel))
    for name, expected in EXPECTED.items():
        expected_approx = [
            value if value is None else pytest.approx(value, rel=1e-6)
            for value in expected
        ]
        assert [
            features[customer][name] for customer in HISTORIES
        ] == expected_approx, name


def test_latest_statement_preserves_missing_values(panel):
    latest = collect_by_customer(latest_table(panel))
    assert [latest[customer]["x"] for customer in HISTORIES] == [
        13,
        6,
        None,
        5,
        13,
        None,
    ]


def test_config_overrides_lags_and_baselines(panel):
    config = HistoryFeatureConfig(lags=(4,), difference_lag=2, baselines=("median",))
    features = collect_by_customer(history_table(panel, recipe=config))["full"]
    assert (
        features["x_lag4"],
        features["x_diff2"],
        features["x_last_last_sub_median"],
    ) == (9, 2, 6)


def test_supports_custom_column_names_and_tinyint_values(spark):
    rows = [
        (7, datetime(2024, 1, 1, hour), 9 - hour, value, 3)
        for hour, value in enumerate([-128, 127])
    ]
    statements = create_local_dataframe(
        spark, rows, "account int, billed timestamp, number bigint, x tinyint, kind int"
    )
    panel = Panel.of(statements, ["account"], "billed", "number", ["kind"])
    names = ["billed_count", "x_diff1", "kind_last_3", "kind_first_-1", "x", "kind_3"]
    assert tuple(history_table(panel, names).wide().first()) == (
        7,
        2,
        255,
        1,
        0,
        127,
        1,
    )


def test_rejects_unknown_feature_names(panel):
    with pytest.raises(SchemaError, match="x_lag5, y_mean, x_last_2"):
        history_table(panel, ["x_mean", "x_lag5", "y_mean", "x_last_2"])


def test_rejects_missing_categorical_column(panel):
    with pytest.raises(SchemaError, match="b_30"):
        Panel.of(panel.statements)


def test_full_width_statements_produce_3983_features(spark, tables):
    assert len(build_history_catalogue(Inputs(spark, tables).panel("train"))) == 3983


def test_features_use_one_shuffle_and_prune_columns(spark, tables):
    plan = get_physical_plan(
        history_table(
            Inputs(spark, tables).panel("train"), ["p_2_median", "b_38_last_2"]
        ).rows
    )
    assert plan.count("Exchange") == 1
    assert (
        "struct<statement_id:bigint,customer_id:string,s_2:date,p_2:float,b_38:tinyint>"
        in plan
    )


@pytest.mark.parametrize("job", [jobs.last_diff, jobs.lag_features])
def test_lags_limit_rows_before_single_shuffle_and_avoid_python_udfs(
    spark, portfolio, job
):
    plan = get_physical_plan(job(spark, portfolio))
    assert (
        plan.count("Exchange") == 1 and "WindowGroupLimit" in plan.split("Exchange")[1]
    )
    assert "Arrow" not in plan and "Python" not in plan


def test_wide_features_use_one_python_pass(spark, portfolio):
    assert (
        get_physical_plan(
            build_wide_history_table(Inputs(spark, portfolio).panel("test"))
        ).count("MapInArrow")
        == 1
    )


def test_latest_table_applies_window_group_limit_before_shuffle(spark, tables):
    plan = get_physical_plan(latest_table(Inputs(spark, tables).panel("train")).rows)
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_dummy_encoding_drops_lowest_level(spark):
    df = create_local_dataframe(
        spark, [(0, 2), (1, -1), (2, None), (3, 10)], "id int, c int"
    )
    encoded = DummyEncoding.fit(FeatureTable.from_wide(df, ["c"], [])).apply(df)
    assert encoded.columns == ["id", "c_2", "c_10"]
    assert sorted(map(tuple, encoded.collect())) == [
        (0, 1, 0),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 1),
    ]


@pytest.mark.parametrize("replacement", [0.0, None])
def test_replace_infinite_preserves_other_values(spark, replacement):
    df = create_local_dataframe(
        spark,
        [(math.inf, -math.inf, None, 1.5)],
        "a double, b double, c double, d double",
    )
    table = (
        FeatureTable.from_wide(df, df.columns, [])
        .replace_infinite(replacement)
        .select(["d", "c", "b", "a"])
    )
    assert tuple(table.wide().first()) == (1.5, None, replacement, replacement)
