"""Streaming jobs that maintain each customer's latest statement, history features and risk scores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from riskloom.functions import history as formulas
from riskloom.functions.arrays import constant_array, missing_count, unpack_element
from riskloom.models.scorecard import load_scorecards
from riskloom.models.scoring import get_required_features, score
from riskloom.operators.columns import nan_to_null
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.gather import (
    evaluate,
    build_feature_grid,
    group_histories,
    merge_latest_statements,
    build_statement_columns,
)
from riskloom.operators.history import get_latest_statements
from riskloom.operators.summaries import (
    merge_packed_summaries,
    merge_summaries,
    build_packed_summaries,
    summarize_chunks,
)
from riskloom.panel import Panel
from riskloom.sources.inputs import Inputs
from riskloom.sources.store import TableStore
from riskloom.streaming.runner import (
    FILES_PER_BATCH,
    run_available_now,
    deduplicate_stream,
    upsert_stream,
)

__all__ = ["stream_latest_statement", "stream_history_features", "stream_score_latest"]

_RECENT_FORMULAS = formulas.difference_formulas() | {
    "mean_last_3m": formulas.period_means()["mean_last_3m"]
}
_RECENT_DEPTH = max(formula.depth for formula in _RECENT_FORMULAS.values())

# Each customer's summaries take about 25 kB.
_HISTORIES_PER_BUCKET = 10_000


def stream_latest_statement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of each test customer's full latest statement, and return a subset of its columns.

    A statement replaces the stored one only if it is newer, so no stateful deduplication is needed.
    """
    panel = Panel.of(Inputs(spark, data_dir).statement_stream("test", files_per_batch))

    def get_newer_statements(
        batch_df: DataFrame, stored: DataFrame | None
    ) -> DataFrame:
        latest_df = nan_to_null(get_latest_statements(panel.with_statements(batch_df)))
        if stored is None:
            return latest_df
        stored_times_df = stored.select(
            "customer_id", panel.moment().alias("known_until")
        )
        is_newer = col("known_until").isNull() | (panel.moment() > col("known_until"))
        return (
            latest_df.join(stored_times_df, "customer_id", "left")
            .filter(is_newer)
            .select(latest_df.columns)
        )

    store = TableStore.at(spark, out_dir).child("streams/latest_statement")
    statements_df = upsert_stream(
        panel.statements, store, panel.keys, get_newer_statements
    )
    return statements_df.select(
        "customer_id",
        "statement_id",
        "s_2",
        col("p_2").cast("double"),
        col("b_38").cast("int"),
        missing_count(statements_df, panel.features).alias("n_missing"),
    )


def _summarize_new_statements(panel: Panel, arrivals: DataFrame) -> DataFrame:
    """Return one row per customer, with their ``newest`` incoming statements and ``summaries`` of all incoming ones."""
    keys, columns = list(panel.keys), panel.numeric
    histories_df, oversized_df = group_histories(arrivals.dropna(subset=keys), keys)
    histories_df = histories_df.withColumn(
        "newest", F.slice("statements", 1, _RECENT_DEPTH)
    )
    summaries_df = build_packed_summaries(histories_df, [*keys, "newest"], columns)
    if oversized_df is None:
        return summaries_df
    merged_df = merge_summaries(summarize_chunks(oversized_df, keys, columns), keys)
    summary_structs = collect_list(
        struct(*(column for column in merged_df.columns if column not in keys))
    )
    packed_df = merged_df.groupBy(*keys).agg(
        sort_array(summary_structs).alias("summaries")
    )
    latest_df = merge_latest_statements(
        oversized_df, keys, _RECENT_DEPTH
    ).withColumnRenamed("statements", "newest")
    return summaries_df.unionByName(packed_df.join(latest_df.hint("merge"), keys))


def _update_histories(
    panel: Panel, arrivals: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Merge the new, deduplicated statements in ``arrivals`` into their customers' stored rows and return those rows.

    Each row holds the customer's latest statements and, per column, the features and underlying summary statistics.
    Row size is independent of history length, and old statements are never reread. Each customer is processed as a
    single row, unless they have too many incoming statements to collect into one.
    """
    keys = list(panel.keys)
    columns = panel.numeric
    summaries_df = _summarize_new_statements(panel, arrivals)
    if stored is not None:
        sorted_statements = sort_array(
            concat("newest", coalesce("statements", array())), asc=False
        )
        summaries_df = summaries_df.join(stored, keys, "left").select(
            *keys,
            F.slice(sorted_statements, 1, _RECENT_DEPTH).alias("newest"),
            merge_packed_summaries(
                "summaries", "coalesce(sort_array(features), array())"
            ).alias("summaries"),
        )
    summary_fields = summaries_df.schema["summaries"].dataType.elementType.names

    def build_feature_struct(summary: Column) -> Column:
        offset = summary["slot"] * len(_RECENT_FORMULAS)
        trends = [
            unpack_element(col("values")[offset + index])
            .cast(formula.data_type)
            .alias(f"x_{suffix}")
            for index, (suffix, formula) in enumerate(_RECENT_FORMULAS.items())
        ]
        feature_name = constant_array(columns, "string")[summary["slot"]].alias(
            "feature"
        )
        stddev = when(
            summary["present"] > 1, sqrt(summary["squares"] / (summary["present"] - 1))
        ).alias("std")
        return struct(
            *(summary[field].alias(field) for field in summary_fields),
            feature_name,
            *trends,
            stddev,
        )

    recent_features = evaluate(
        summaries_df.withColumn("statements", col("newest")),
        columns,
        build_feature_grid(columns, _RECENT_FORMULAS),
    )
    features = transform("summaries", build_feature_struct).alias("features")
    return recent_features.rows.select(
        *keys, features, col("newest").alias("statements")
    )


def stream_history_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain test customers' history aggregates and recent trends, and return one row per customer and feature."""
    panel = Panel.of(Inputs(spark, data_dir).statement_stream("test", files_per_batch))
    packed_df = panel.statements.select(
        *panel.keys, panel.statement_id, *build_statement_columns(panel, panel.numeric)
    )
    histories_df = upsert_stream(
        deduplicate_stream(packed_df, [panel.statement_id]),
        TableStore.at(spark, out_dir).child("streams/history_features"),
        panel.keys,
        partial(_update_histories, panel),
        bucket_rows=_HISTORIES_PER_BUCKET,
    )
    return histories_df.select("customer_id", inline("features")).select(
        "customer_id",
        "feature",
        col("count").cast("bigint").alias("s_2_count"),
        *(
            col(name).alias(f"x_{name}")
            for name in ("mean", "std", "min", "max", "first", "last")
        ),
        *(f"x_{suffix}" for suffix in _RECENT_FORMULAS),
    )


def stream_score_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fold: int = 3,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score every test statement once on arrival with the saved latest-statement scorecard.

    Returns all stored scores, with ``is_current`` flagging each customer's latest statement.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, out_dir).child("streams/statement_scores")
    weights_df = inputs.scorecard_weights("latest").filter(col("fold") == fold)
    scorecards = load_scorecards(inputs.scorecard_bins("latest"), weights_df)
    if not scorecards:
        raise ValueError(f"the saved scorecard has no fold {fold}")
    id_columns = ["statement_id", "customer_id", "s_2"]
    panel = Panel.of(inputs.statement_stream("test", files_per_batch))
    scored_df = score(
        FeatureTable.from_wide(
            panel.statements, get_required_features(scorecards), id_columns
        ),
        scorecards,
    )
    deduplicated_df = deduplicate_stream(
        scored_df.select(*id_columns, "prediction"), ["statement_id"]
    )
    run_available_now(
        deduplicated_df.writeStream.format("parquet").option(
            "path", store.path("table")
        ),
        store,
    )

    stored_scores_df = spark.read.schema(deduplicated_df.schema).parquet(
        store.path("table")
    )
    latest_df = get_latest_statements(panel.with_statements(stored_scores_df)).select(
        "statement_id", lit(True).alias("is_current")
    )
    return stored_scores_df.join(latest_df, "statement_id", "left").fillna(
        False, ["is_current"]
    )
