"""Streaming jobs that keep monthly reports up to date, including past months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, trunc

from riskloom.operators.history import deduplicate_statements
from riskloom.operators.profiling import count_missing, flag_missing
from riskloom.panel import Panel
from riskloom.sources.inputs import Inputs
from riskloom.sources.store import TableStore
from riskloom.streaming.runner import FILES_PER_BATCH, deduplicate_stream, upsert_stream

__all__ = ["stream_target_by_month", "stream_missing_monitor"]


def stream_target_by_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain exact monthly counts of labelled train statements and customers per class.

    Each row emits a statement event and a customer event for its month. The events are deduplicated across
    micro-batches, then counted per customer before being joined to the labels.
    """
    inputs = Inputs(spark, data_dir)
    labels_df = inputs.labels()
    keys = ["month_start", "target"]
    events_df = inputs.statement_stream("train", files_per_batch).select(
        trunc("s_2", "month").alias("month_start"),
        "customer_id",
        expr(
            "stack(2, statement_id, NULL, NULL, customer_id) AS (statement, customer)"
        ),
    )

    def update_monthly_counts(
        batch_df: DataFrame, stored_df: DataFrame | None
    ) -> DataFrame:
        counts_df = (
            batch_df.groupBy("month_start", "customer_id")
            .agg(
                count("statement").alias("n_statements"),
                count("customer").alias("n_customers"),
            )
            .join(labels_df, "customer_id")
            .select(*keys, "n_statements", "n_customers")
        )
        if stored_df is not None:
            counts_df = counts_df.union(stored_df.select(counts_df.columns))
        totals_df = counts_df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ("n_statements", "n_customers"))
        )
        month_total = F.sum("n_statements").over(Window.partitionBy("month_start"))
        return totals_df.withColumn(
            "statement_share", col("n_statements") / month_total
        )

    store = TableStore.at(spark, out_dir).child("streams/target_by_month")
    deduplicated_df = deduplicate_stream(
        events_df, ["month_start", "statement", "customer"]
    )
    return upsert_stream(deduplicated_df, store, keys, update_monthly_counts)


def stream_missing_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Monitor monthly missing-value rates in the test statements against the train baseline."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, out_dir).child("streams/missing_monitor")
    missing_rate = col("n_missing") / col("n_rows")

    def compute_baseline_rates() -> DataFrame:
        train_panel = flag_missing(inputs.panel("train"))
        return count_missing(
            deduplicate_statements(train_panel), train_panel.features
        ).select("feature", missing_rate.alias("train_share"))

    test_panel = flag_missing(
        Panel.of(inputs.statement_stream("test", files_per_batch))
    )
    flags_df = test_panel.statements.select(
        "statement_id", trunc("s_2", "month").alias("month_start"), "flags"
    )
    monthly_df = count_missing(
        deduplicate_stream(flags_df, ["statement_id"]),
        test_panel.features,
        ["month_start"],
    )
    counts_df = upsert_stream(
        monthly_df,
        store,
        ["month_start", "feature"],
        lambda batch_df, _: batch_df,
        "update",
    )

    # The stream stores only counts, so past months are always compared with the current train statements.
    baseline_df = broadcast(
        store.resume(
            "train_shares", inputs.stamp("train_statements"), compute_baseline_rates
        )
    )
    report_df = counts_df.join(baseline_df, "feature", "left").select(
        "month_start",
        "feature",
        col("n_rows").alias("n_statements"),
        "n_missing",
        missing_rate.alias("missing_share"),
        "train_share",
        (missing_rate - col("train_share")).alias("share_gap"),
    )
    return store.write("report", report_df)
