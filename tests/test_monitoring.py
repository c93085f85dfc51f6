"""Test that each backtest month matches the saved blend's point-in-time predictions at month end."""

from datetime import date

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq

from riskloom.plans import monitoring
from tests.helpers import (
    make_modified_data_dir,
    defined_result,
    to_pandas,
    read_labelled_statements,
    rank_metric_from_scores,
)


def test_backtest_matches_point_in_time_scoring(spark, tables, tmp_path, as_if_large):
    backtest = to_pandas(monitoring.month_end_backtest(spark, tables))
    statements = read_labelled_statements(tables).assign(
        month=lambda df: [day.replace(day=1) for day in df["s_2"]]
    )
    assert set(backtest["month_start"]) == set(statements["month"])
    for month, scores in backtest.groupby("month_start"):
        statement_counts = (
            statements[statements["month"] <= month]
            .groupby("customer_id")["statement_id"]
            .nunique()
        )
        assert sorted(zip(scores["customer_id"], scores["n_statements"])) == sorted(
            statement_counts.items()
        )
        np.testing.assert_allclose(
            scores["month_metric"],
            rank_metric_from_scores(scores.round({"prediction": 9})),
        )

    august_snapshot = pq.read_table(f"{tables}/train_statements.parquet").filter(
        pc.field("s_2") < date(2023, 9, 1)
    )
    data_dir = make_modified_data_dir(
        tables, tmp_path / "august", test_statements=lambda _: august_snapshot
    )
    expected = (
        defined_result(data_dir, "score_saved_blend")
        .to_pandas()
        .set_index("customer_id")["prediction"]
    )
    august_scores = backtest[backtest["month_start"] == date(2023, 8, 1)]
    np.testing.assert_allclose(
        august_scores["prediction"], expected[august_scores["customer_id"]], rtol=1e-9
    )
