"""Tests that column-wise encoding of wide tables produces standard Parquet without materializing wide Spark rows."""

import math

import pyarrow.parquet as pq
import pytest

from riskloom.operators.feature_table import FeatureTable
from riskloom.plans import features
from riskloom.runtime import create_local_dataframe
from riskloom.sources import wide_parquet
from riskloom.sources.feature_store import FeatureStore
from riskloom.sources.store import TableStore
from tests.helpers import assert_same_rows, get_physical_plan

TYPES = {
    "mean": "double",
    "a change": "float",
    "code": "int",
    "count": "bigint",
    "absent": "double",
}


@pytest.fixture(scope="module")
def table(spark):
    edge_cases = [math.inf, -math.inf, math.nan, None, 0.1]
    rows = [
        (
            f"c{n}" if n else None,
            n % 3,
            [edge_cases[n % 5], n / 4, n % 2 or None, n, math.nan],
        )
        for n in range(20)
    ]
    rows = create_local_dataframe(
        spark, rows, "customer_id string, fold int, values array<double>"
    )
    return FeatureTable(rows.coalesce(1), TYPES)


@pytest.fixture
def store(spark, tmp_path):
    return FeatureStore(TableStore.at(spark, str(tmp_path)))


def test_file_size_is_bounded_and_all_readers_return_same_rows(
    table, store, tmp_path, settings, monkeypatch
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    monkeypatch.setattr(wide_parquet, "FILE_CELLS", 7 * 8)
    expected = table.wide().toArrow()
    store.write("train", table)
    assert store.has("train")
    assert sorted(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*.parquet")
    ) == [4, 8, 8]
    assert_same_rows(store.read("train"), expected)
    assert_same_rows(pq.read_table(tmp_path / "features/plain/train"), expected)
    for max_bytes, expected_scan in {
        1 << 20: "FileScan binaryFile",
        0: "FileScan parquet",
    }.items():
        monkeypatch.setattr(wide_parquet, "MAX_FETCHED_BYTES", max_bytes)
        loaded_table = store.load("train", names=table.names, ids=table.ids)
        assert expected_scan in get_physical_plan(loaded_table.rows)
        assert_same_rows(loaded_table.wide(), expected)


def test_file_row_limit_applies_to_table_without_features(table, store, monkeypatch):
    monkeypatch.setattr(wide_parquet, "FILE_ROWS", 10)
    stored_df = store.write_table("ids", table.select([]))
    assert (len(stored_df.inputFiles()), stored_df.count(), stored_df.columns) == (
        2,
        20,
        table.ids,
    )


def test_overwrite_with_empty_table_preserves_schema(table, store):
    store.write("test", table)
    store.write("test", table.with_rows(table.rows.limit(0)))
    assert (
        store.read("test").dtypes == table.wide().dtypes
        and store.read("test").count() == 0
    )


def test_write_to_spark_only_filesystem_uses_configured_codec(
    spark, table, tmp_path, settings
):
    settings("fs.viewfs.mounttable.features.link./out", tmp_path.as_uri())
    store = FeatureStore(TableStore.at(spark, "viewfs://features/out"), "zstd")
    store.write("test", table)
    assert_same_rows(
        store.load("test", names=table.names, ids=table.ids).wide(), table.wide()
    )
    assert (
        pq.read_metadata(next(tmp_path.rglob("part-*")))
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )


def test_build_feature_tables_reads_output_without_spark_parquet_scan(
    spark, portfolio, tmp_path
):
    result_df = features.build_feature_tables(
        spark, portfolio, str(tmp_path), split="test"
    )
    assert "FileScan parquet" not in get_physical_plan(result_df)
    stored_df = spark.read.parquet(str(tmp_path / "features/plain/test"))
    p_2_df = result_df.where("feature = 'p_2'").selectExpr(
        "customer_id", "s_2_count", "x_diff1 AS p_2_diff1"
    )
    assert_same_rows(p_2_df, stored_df.select(p_2_df.columns))


def test_folds_are_written_in_one_stage(spark, table, store):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", store.store.root)
    store.write_folds(table)
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = sc.statusTracker().getJobIdsForGroup(store.store.root)
    assert len(sc.statusTracker().getJobInfo(job_id).stageIds) == 1
    stored_df = store.read_folds().rows
    assert len(stored_df.inputFiles()) == 3
    assert_same_rows(stored_df.select(*table.ids, *table.names), table.wide())


def test_selected_feature_values_are_counted_without_checkpoint_or_unpivot(
    spark, portfolio, tmp_path, monkeypatch
):
    monkeypatch.delattr(FeatureTable, "checkpoint")
    monkeypatch.delattr(FeatureTable, "cells")
    counts = features.select_features_by_name(
        spark, portfolio, str(tmp_path), prefixes=["d_", "none_"]
    ).collect()
    for split in ("train", "test"):
        stored = pq.read_table(
            tmp_path / f"features/by_prefix/{split}/d_features"
        ).drop_columns("customer_id")
        assert {
            row.feature: row.n_present for row in counts if row.split == split
        } == dict(stored.to_pandas().count())
