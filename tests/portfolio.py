"""A small synthetic credit card portfolio for tests.

The risk signal is in ``p_2`` (lower is riskier) and, more weakly, in ``d_39`` and ``b_38``; no other feature is
predictive. Edge cases include short and long histories, two statements on the same date, duplicate rows, one
statement duplicated sixty times, a skewed account with a third of the rows, null, NaN and negative zero, a
constant column, an all-missing column, unlabelled customers, labels without statements, and categorical codes
that occur in only one split.
"""

import hashlib
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.schema import CATEGORICAL_FEATURES, FOLDS

ALGORITHMS = ("large_leaf", "shallow", "logistic")


def customer_id(name):
    return hashlib.sha256(str(name).encode()).hexdigest()


def _generate_statements(rng, split, n_customers, start_date):
    risk = rng.normal(size=n_customers)
    lengths = np.where(
        rng.random(n_customers) < 0.7, 13, rng.integers(1, 17, n_customers)
    )
    lengths[:3] = lengths.sum() // 2, 1, 14
    customer_idx = np.repeat(np.arange(n_customers), lengths)
    step = np.concatenate([np.arange(length) for length in lengths])
    n_rows = len(customer_idx)
    start_offsets = rng.integers(0, 2, n_customers) * np.maximum(13 - lengths, 0)
    days = np.where(
        customer_idx == 0,
        rng.integers(0, 390, n_rows),
        np.minimum(step + start_offsets[customer_idx], 12) * 30.5 + 9,
    )

    def make_float_column(values, missing=0.05):
        values = np.round(values, 2).astype(np.float32)
        values[rng.random(n_rows) < missing] = np.nan
        return pa.array(values, mask=rng.random(n_rows) < missing)

    def make_int_column(values, data_type, missing=0.05):
        return pa.array(
            np.asarray(values).astype(data_type), mask=rng.random(n_rows) < missing
        )

    ids = [customer_id(f"{split} {i}") for i in range(n_customers)]
    columns = {
        "statement_id": rng.permutation(n_rows) - n_rows // 2,
        "customer_id": [ids[i] for i in customer_idx],
        "s_2": [start_date + timedelta(days=int(day)) for day in days],
        "p_2": make_float_column(-risk[customer_idx] + rng.normal(0, 0.3, n_rows)),
        "b_2": make_float_column(rng.normal(0, 0.01, n_rows)),
        "b_7": make_float_column(
            np.where(step == 0, np.nan, rng.lognormal(0, 2, n_rows)), missing=0
        ),
        "d_39": make_int_column(
            np.clip(risk[customer_idx] + rng.normal(0, 2, n_rows), 0, 9), np.int16
        ),
        "d_42": make_float_column(np.full(n_rows, np.nan)),
        "s_3": make_float_column(np.full(n_rows, 0.1)),
        "r_2": make_int_column(rng.random(n_rows) < 0.2, np.int8, missing=0),
        **{
            name: make_int_column(rng.integers(0, 2, n_rows), np.int8)
            for name in CATEGORICAL_FEATURES
        },
        "b_38": make_int_column(
            np.clip(2.5 + risk[customer_idx] + rng.normal(size=n_rows), 0, 5), np.int8
        ),
        "d_64": make_int_column(
            rng.choice([-2, -1, 10] if split == "train" else [-1, 2], n_rows),
            np.int8,
            missing=0.6,
        ),
    }
    row_indices = np.concatenate(
        [
            np.arange(n_rows),
            rng.integers(0, n_rows, n_rows // 30),
            np.full(60, n_rows - 1),
        ]
    )
    return pa.table(columns).take(rng.permutation(row_indices)), pd.Series(risk, ids)


def _scores(rng, risk):
    scores = pd.DataFrame(
        [
            (
                customer,
                algorithm,
                i % len(FOLDS),
                round(1 / (1 + np.exp(1 - customer_risk + rng.normal())), 1),
            )
            for i, (customer, customer_risk) in enumerate(risk.items())
            for algorithm in ALGORITHMS
            if rng.random() < 0.97
        ],
        columns=["customer_id", "algorithm", "fold", "prediction"],
    )
    scores.loc[rng.random(len(scores)) < 0.03, "prediction"] = np.nan
    return pd.concat([scores, scores.head(25)]).astype({"fold": "int32"})


def write_portfolio(output_dir):
    """Write the portfolio tables as Parquet files to ``output_dir`` and return its path."""
    rng = np.random.default_rng(7)
    train, risk = _generate_statements(rng, "train", 400, date(2023, 1, 1))
    test, _ = _generate_statements(rng, "test", 60, date(2024, 2, 1))
    pq.write_table(train, output_dir / "train_statements.parquet", row_group_size=1000)
    pq.write_table(test, output_dir / "test_statements.parquet")

    targets = (risk + rng.normal(0, 0.4, len(risk)) > 0.6).iloc[:-5]
    targets[customer_id("no statements")] = True
    labels = (
        targets.astype("int32").rename_axis("customer_id").reset_index(name="target")
    )
    labels.to_parquet(output_dir / "train_labels.parquet")
    _scores(rng, risk).to_parquet(output_dir / "validation_scores.parquet", index=False)

    score_diffs = {
        "p_2_last": -0.1,
        "b_2_mean": -5e-7,
        "b_2_max": 0.0,
        "b_7_std": 0.002,
        "retired": 0.0,
    }
    reports = pd.DataFrame(
        [
            (algorithm, fold, feature, 0.7 + score_diff, score_diff)
            for algorithm in ALGORITHMS[:2]
            for fold in FOLDS
            for feature, score_diff in score_diffs.items()
        ],
        columns=["algorithm", "fold", "feature", "permuted_score", "score_diff"],
    )
    reports.astype({"fold": "int32"}).to_parquet(
        output_dir / "permutation_reports.parquet"
    )
    return str(output_dir)
