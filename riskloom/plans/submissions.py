"""Jobs that ingest, validate and blend prediction files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.models.calibration import calibrate, fit_calibration
from riskloom.operators import blending
from riskloom.operators.blending import STANDARD_BLEND, Member
from riskloom.operators.metrics import join_scores_with_labels
from riskloom.plans.evaluation import cv_summary
from riskloom.runtime import materialize, run_actions_concurrently
from riskloom.sources.inputs import Inputs
from riskloom.sources.predictions import (
    get_latest_valid_predictions,
    parse_lines,
    with_status,
    write_predictions,
)
from riskloom.sources.store import TableStore

__all__ = [
    "ingest_submissions",
    "blend_submissions",
    "best_fold_blend",
    "fold_average_submission",
    "calibrate_predictions",
]

_FILE_KEYS = ("algorithm", "fold")


def _select_quarantined_lines(df: DataFrame) -> DataFrame:
    return df.filter("fault <> 'header'").select(
        *_FILE_KEYS, "line_id", "line_text", col("fault").alias("reason")
    )


def ingest_submissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw prediction files into a typed table, and quarantine the lines that fail schema validation.

    Every line is recorded in a ledger partitioned by source file, so reloading a file overwrites only its rows.
    The ``accepted`` and ``quarantine`` tables are derived from the ledger, which is also returned.
    """
    store = TableStore.at(spark, out_dir).child("submissions")
    parsed_df = materialize(parse_lines(Inputs(spark, data_dir).submission_lines()))
    ledger_df = store.replace_partitions("ledger", with_status(parsed_df), _FILE_KEYS)
    accepted_df = ledger_df.filter("status = 'accepted'").select(
        *_FILE_KEYS, "customer_id", "prediction"
    )
    run_actions_concurrently(
        spark,
        lambda: store.write("accepted", accepted_df, _FILE_KEYS),
        lambda: store.write("quarantine", _select_quarantined_lines(ledger_df)),
    )
    return ledger_df.select(
        "line_id", *_FILE_KEYS, "status", "customer_id", "prediction"
    )


def _blend_files(
    inputs: Inputs, store: TableStore, members: Sequence[Member]
) -> DataFrame:
    parsed_df = materialize(
        parse_lines(blending.rows_of_members(inputs.submission_lines(), members))
    )
    blended_df = materialize(
        blending.blend(get_latest_valid_predictions(parsed_df), members)
    )
    run_actions_concurrently(
        inputs.spark,
        lambda: write_predictions(store, "submission", blended_df),
        lambda: store.write("rejected_lines", _select_quarantined_lines(parsed_df)),
        lambda: store.write(
            "absent_customers", blending.absent_members(blended_df, members)
        ),
    )
    return blended_df


def blend_submissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    members: Sequence[tuple[str, int, float]] = STANDARD_BLEND,
) -> DataFrame:
    """Blend the prediction files of (algorithm, fold, weight) members by customer, and write the submission.

    A customer missing from any member gets no prediction. These customers and all rejected lines are written
    alongside the submission.
    """
    store = TableStore.at(spark, out_dir).child("blend")
    blended_df = _blend_files(
        Inputs(spark, data_dir), store, [Member(*member) for member in members]
    )
    return blended_df.select("customer_id", "n_members", "prediction")


def best_fold_blend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select each algorithm's best fold by its validation metric, and blend those prediction files."""
    best_folds = blending.best_folds(cv_summary(spark, data_dir))
    members = [
        member._replace(fold=best_folds.get(member.algorithm))
        for member in STANDARD_BLEND
    ]
    blended_df = _blend_files(
        Inputs(spark, data_dir),
        TableStore.at(spark, out_dir).child("best_fold_blend"),
        members,
    )
    fold_columns = [
        lit(member.fold).cast("int").alias(f"{member.algorithm}_fold")
        for member in members
    ]
    return blended_df.select("customer_id", *fold_columns, "prediction")


def fold_average_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average each algorithm's per-fold prediction files into one submission, and report the spread across folds."""
    accepted_df = get_latest_valid_predictions(
        parse_lines(Inputs(spark, data_dir).submission_lines())
    )
    averages_df = materialize(blending.average_folds(accepted_df))
    write_predictions(
        TableStore.at(spark, out_dir), "fold_averages", averages_df, ["algorithm"]
    )
    return averages_df


def calibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate every accepted test score to a probability of default for the whole portfolio.

    Each algorithm's calibration curve is fitted on its out-of-fold scores, corrected for payer downsampling.
    """
    inputs = Inputs(spark, data_dir)
    curves, accepted_df = run_actions_concurrently(
        spark,
        lambda: fit_calibration(
            join_scores_with_labels(inputs.table("validation_scores"), inputs.labels())
        ),
        lambda: materialize(
            get_latest_valid_predictions(parse_lines(inputs.submission_lines()))
        ),
    )
    return calibrate(
        accepted_df.select(*_FILE_KEYS, "customer_id", "prediction"), curves
    )
