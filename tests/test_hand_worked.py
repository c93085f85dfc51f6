"""Test jobs on a synthetic portfolio of seven customers, small enough to compute every expected value by hand."""

from datetime import date
from math import exp, inf, log, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.cli import JOBS
from riskloom.runtime import create_local_dataframe
from riskloom.schema import (
    CATEGORICAL_FEATURES,
    STATEMENT_COLUMNS,
    TABLE_COLUMNS,
    to_ddl,
)
from tests.helpers import make_modified_data_dir

A, B, C, D, E, F, X, Y = (digit * 64 for digit in "abcdef12")
JAN, FEB, MAR, MAR_7, APR, MAY = (
    date(2023, *day) for day in [(1, 2), (2, 6), (3, 6), (3, 7), (4, 3), (5, 1)]
)

# Columns: statement_id, customer_id, s_2 (date), p_2, r_2, b_38. Statement 3 is intentionally duplicated.
STATEMENTS = {
    "train": [
        *[
            (1, A, JAN, None, 0, 1),
            (2, A, FEB, 0.5, 1, 1),
            (3, A, MAR, 0.25, 1, 2),
            (3, A, MAR, 0.25, 1, 2),
        ],
        *[(4, B, JAN, 1.0, 0, 1), (5, B, MAR, 0.75, 0, None)],
        *[(6, C, FEB, 0.25, 0, 1), (7, C, MAR_7, nan, 0, 1)],
        (8, D, JAN, 0.5, 1, 2),
        (9, E, MAR_7, None, 0, 3),
    ],
    "test": [
        (10, X, APR, 0.25, 0, 2),
        (11, Y, APR, None, 1, 3),
        (12, Y, MAY, 1.0, 1, 3),
    ],
}


def make_stump(algorithm, fold, tree, feature, threshold, left_value):
    tree_key = (algorithm, fold, tree)
    leaves = [
        (*tree_key, node, "", 0.0, -1, -1, -1, value)
        for node, value in ((1, left_value), (2, -left_value))
    ]
    return [(*tree_key, 0, feature, threshold, 1, 2, 1, 0.0), *leaves]


TABLES = {
    "train_labels": [(A, 1), (B, 0), (C, 0), (D, 1), (F, 1)],
    "validation_scores": [
        *zip((A, B, C, D), ["large_leaf"] * 4, (0, 0, 0, 0), (0.9, 0.5, 0.2, 0.5)),
        *zip((A, B, C, D), ["shallow"] * 4, (0, 0, 0, 0), (0.1, 0.9, 0.8, 0.2)),
        *zip((A, B, C, D), ["logistic"] * 4, (1, 1, 0, 0), (0.8, 0.1, 0.6, 0.4)),
    ],
    "submission_lines": [
        (1, "large_leaf", 0, f"{X},0.5"),
        (2, "shallow", 0, f"{X},0.25"),
        (3, "logistic", 0, f"{X},0.25"),
        (4, "logistic", 0, f"{Y},1"),
        (5, "logistic", 1, f"{X},0.75"),
    ],
    "tree_nodes": [
        *make_stump("large_leaf", 0, 0, "p_2_last", 0.4, 1.0),
        *make_stump("large_leaf", 0, 1, "r_2_max", 0.5, -2.0),
        *make_stump("large_leaf", 1, 0, "p_2_last", 0.4, 1.0),
        *make_stump("shallow", 3, 0, "r_2_max", 0.5, -1.0),
        *make_stump("shallow", 3, 1, "r_2_max", 0.5, -1.0),
        *make_stump("shallow", 4, 0, "p_2_last", 0.4, 0.5),
    ],
    "scorecard_bins": [
        (scorecard, feature, *interval, [], woe, 0.5)
        for scorecard, feature in (("latest", "p_2"), ("history", "p_2_last"))
        for interval, woe in (((0, -inf, 0.5), -1.0), ((1, 0.5, inf), 1.0))
    ],
    "scorecard_weights": [
        *[("history", 3, "intercept", 0.5), ("history", 3, "p_2_last", -2.0)],
        *[("latest", 3, "intercept", 0.0), ("latest", 3, "p_2", -log(3))],
    ],
}


def blend(*log_odds):
    return sum(
        weight / (1 + exp(-logit)) for weight, logit in zip((0.4, 0.4, 0.2), log_odds)
    )


def mean_log_loss(*margins):
    return sum(log(1 + exp(-margin)) for margin in margins) / len(margins)


STREAM_CASES = [
    (
        "stream_latest_statement",
        "true",
        "*",
        [(X, 10, APR, 0.25, 2, 175), (Y, 12, MAY, 1, 3, 175)],
    ),
    (
        "stream_history_features",
        f"customer_id = '{Y}' AND feature IN ('p_2', 'r_2')",
        "feature s_2_count x_mean x_std x_first x_diff1",
        [("p_2", 2, 1, None, 1, None), ("r_2", 2, 1, 0, 1, 0)],
    ),
    (
        "stream_score_latest",
        "true",
        "statement_id prediction is_current",
        [(10, 0.75, True), (11, 0.5, False), (12, 0.25, True)],
    ),
    (
        "stream_target_by_month",
        "month(month_start) IN (1, 3)",
        "target n_statements n_customers statement_share",
        [(0, 1, 1, 1 / 3), (0, 2, 2, 2 / 3), (1, 1, 1, 1 / 3), (1, 2, 2, 2 / 3)],
    ),
    (
        "stream_missing_monitor",
        "feature = 'p_2'",
        "n_statements n_missing train_share share_gap",
        [(1, 0, 1 / 3, -1 / 3), (2, 1, 1 / 3, 1 / 6)],
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("by_hand")
    for split, rows in STATEMENTS.items():
        columns = dict(
            zip(
                ("statement_id", "customer_id", "s_2", "p_2", "r_2", "b_38"),
                map(list, zip(*rows)),
            )
        )
        statements = pa.table(
            dict.fromkeys(CATEGORICAL_FEATURES, [0] * len(rows)) | columns
        )
        pq.write_table(statements, path / f"{split}_statements.parquet")
    for name, rows in TABLES.items():
        pq.write_table(
            create_local_dataframe(spark, rows, to_ddl(TABLE_COLUMNS[name])).toArrow(),
            path / f"{name}.parquet",
        )
    return str(path)


@pytest.fixture(scope="module")
def declared_folder(spark, folder, tmp_path_factory):
    """Return a copy of ``folder`` with the full statement schema that streaming jobs require."""

    def add_missing_columns(statements):
        return create_local_dataframe(
            spark,
            statements.to_pandas().reindex(columns=list(STATEMENT_COLUMNS)),
            schema,
        ).toArrow()

    path = tmp_path_factory.mktemp("declared") / "tables"
    schema = to_ddl(STATEMENT_COLUMNS)
    return make_modified_data_dir(
        folder,
        path,
        train_statements=add_missing_columns,
        test_statements=add_missing_columns,
    )


def assert_filtered_rows(result, condition, columns, expected):
    rows = sorted(result.where(condition).select(*columns.split()).collect())
    assert [tuple(row) for row in rows] == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize(
    "job, condition, columns, expected",
    STREAM_CASES,
    ids=[case[0] for case in STREAM_CASES],
)
def test_streaming_job_matches_hand_computed_values(
    spark, declared_folder, job, condition, columns, expected
):
    assert_filtered_rows(
        JOBS[job](spark, declared_folder), condition, columns, expected
    )
