"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskloom.operators import gather, ordering, quantiles, skew
from tests.portfolio import write_portfolio


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables():
    """Return the path to the smallest sample dataset with the full schema."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_tables(tables):
    """Return the path to a 10x larger dataset, with enough labelled rows for model evaluation."""
    return str(Path(tables).with_name("sf0.01"))


@pytest.fixture(scope="session")
def portfolio(tmp_path_factory):
    """Create a synthetic data directory with a few features, a known signal and edge-case rows."""
    return write_portfolio(tmp_path_factory.mktemp("portfolio"))


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark config values for the duration of one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Lower the size thresholds so that small tables exercise the code paths for large and skewed data."""
    monkeypatch.setattr(gather, "MAX_GATHERED_ROWS", 14)
    monkeypatch.setattr(gather, "PIECE_ROWS", 6)
    monkeypatch.setattr(ordering, "BLOCK_BITS", 3)
    monkeypatch.setattr(quantiles, "SKETCH_ROWS", 100)
    monkeypatch.setattr(quantiles, "BRACKETS", 40)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 2)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
