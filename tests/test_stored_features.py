"""Tests that jobs return the same rows from stored features as from statements and never reuse stale features."""

import shutil
from datetime import date

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskloom.operators.history import build_wide_history_table
from riskloom.plans import features
from riskloom.sources.inputs import Inputs
from riskloom.sources.store import TableStore
from riskloom.sources.upsert import UpsertTable
from tests.helpers import assert_same_rows, to_pandas

N_TREES = 2


def test_refresh_detects_late_statements_and_skipped_months(spark, portfolio, tmp_path):
    all_statements = pq.read_table(f"{portfolio}/test_statements.parquet")
    pre_july_statements = all_statements.filter(pc.field("s_2") < date(2024, 7, 1))
    late_statements = pre_july_statements.filter(pc.field("s_2") < date(2024, 4, 1))[:8]

    def refresh_and_verify(run_id, statements):
        (tmp_path / str(run_id)).mkdir()
        pq.write_table(statements, tmp_path / str(run_id) / "test_statements.parquet")
        actions_pdf = to_pandas(
            features.refresh_feature_table(
                spark, str(tmp_path / str(run_id)), str(tmp_path)
            )
        )
        stored = UpsertTable(
            TableStore.at(spark, str(tmp_path / "features/refreshed/test")),
            ("customer_id",),
        ).read()
        expected = build_wide_history_table(
            Inputs(spark, str(tmp_path / str(run_id))).panel("test")
        )
        assert_same_rows(stored.drop(features.STATEMENTS_DIGEST_COLUMN), expected)
        return set(actions_pdf["customer_id"][actions_pdf["merge_action"] != "kept"])

    refresh_and_verify(
        0,
        pre_july_statements.filter(
            ~pc.field("statement_id").isin(late_statements["statement_id"])
        ),
    )
    assert refresh_and_verify(1, pre_july_statements) == set(
        late_statements["customer_id"].to_pylist()
    )
    assert refresh_and_verify(2, all_statements)
    assert not refresh_and_verify(3, all_statements)
