"""Test that features are written to the fold store and read by the models without extra sorts or copies."""

import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from riskloom.operators import gather
from riskloom.operators.history import history_table
from riskloom.sources.feature_store import FeatureStore
from riskloom.sources.inputs import Inputs
from riskloom.sources.store import TableStore
from tests.helpers import assert_same_rows


def get_last_plan_nodes(spark):
    """Return the node names in the most recent query's final physical plan, in top-down order."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    return " ".join(
        re.findall(r"(\w+) +\(\d+\)", plan.partition("== Initial Plan ==")[0])
    )


def test_write_folds_computes_and_encodes_in_one_pass_without_sorting_output(
    spark, portfolio, tmp_path, monkeypatch
):
    monkeypatch.setattr(gather, "MAX_GATHERED_ROWS", 14)
    inputs = Inputs(spark, portfolio)
    store = FeatureStore(TableStore.at(spark, str(tmp_path)))
    customers = inputs.labels().withColumn("fold", pmod(F.hash("customer_id"), lit(3)))
    table = history_table(inputs.panel("train"), customers=customers)
    original_conf = spark.conf.getAll
    store.write_folds(table)
    plan = get_last_plan_nodes(spark)
    assert (
        "WriteFiles Union MapInArrow Sort" in plan
        and "MapInArrow Sort MapInArrow" not in plan
    )
    assert spark.conf.getAll == original_conf
    assert_same_rows(
        store.read_folds().rows.select(*table.ids, *table.names), table.wide()
    )

    defaulters = table.with_rows(table.rows.where("target = 1"))
    assert {
        row.target
        for row in store.write_folds(defaulters).rows.select("target").collect()
    } == {1}
