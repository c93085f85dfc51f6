"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.cli import JOBS
from riskloom.runtime import get_shared_dir
from riskloom.schema import TABLE_COLUMNS
from riskloom.sources.upsert import UpsertTable
from tests.helpers import assert_same_rows, defined_result

STREAMED_TABLES = {
    "stream_latest_statement": "test_statements",
    "stream_history_features": "test_statements",
    "stream_score_latest": "test_statements",
    "stream_missing_monitor": "test_statements",
    "stream_target_by_month": "train_statements",
}


class StreamFeeder:
    """Splits a table into three out-of-order files with duplicate rows and runs a job on those delivered so far."""

    def __init__(self, spark, tables_dir, work_dir, job):
        self.spark = spark
        self.folder = work_dir
        self.job = job
        streamed_table_name = STREAMED_TABLES[job]
        self.inbox = work_dir / f"{streamed_table_name}.parquet"
        self.inbox.mkdir()
        for table_name in TABLE_COLUMNS.keys() - {streamed_table_name}:
            (work_dir / f"{table_name}.parquet").symlink_to(
                f"{tables_dir}/{table_name}.parquet"
            )
        statements = pq.read_table(f"{tables_dir}/{streamed_table_name}.parquet")
        permutation = np.random.default_rng(0).permutation(statements.num_rows)
        self.files = [
            statements.take(np.append(chunk, permutation[::9]))
            for chunk in np.array_split(permutation, 3)
        ]

    def deliver(self, *file_indices):
        for file_index in file_indices:
            pq.write_table(
                self.files[file_index], self.inbox / f"delivery_{file_index}.parquet"
            )

    def run(self):
        return JOBS[self.job](
            self.spark, str(self.folder), str(self.folder / "out"), files_per_batch=1
        )


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_subsequent_runs_handle_late_and_duplicate_statements(
    spark, tables, tmp_path, job
):
    feeder = StreamFeeder(spark, tables, tmp_path, job)
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    initial_checkpoints = set(shared_dir.rglob("rdd-*"))
    feeder.deliver(0)
    feeder.run()
    feeder.deliver(1, 2)
    assert_same_rows(feeder.run(), defined_result(tables, job))
    assert set(shared_dir.rglob("rdd-*")) <= initial_checkpoints


@pytest.mark.parametrize("job", ["stream_history_features", "stream_target_by_month"])
def test_batch_replay_after_failure_is_idempotent(
    spark, tables, tmp_path, monkeypatch, as_if_large, job
):
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, version, *args):
        original_upsert(table, version, *args)
        if version == 1:
            raise InterruptedError

    feeder = StreamFeeder(spark, tables, tmp_path, job)
    feeder.deliver(0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        feeder.run()
    assert_same_rows(feeder.run(), defined_result(tables, job))
