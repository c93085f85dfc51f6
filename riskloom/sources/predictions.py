"""Read, write and validate prediction CSV files with the header ``customer_ID,prediction``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)

from riskloom.operators.ordering import sort_into_blocks
from riskloom.runtime import materialize
from riskloom.sources.store import TableStore, create_overwrite_writer

HEADER = "customer_ID,prediction"

_FILE_KEYS = ("algorithm", "fold")

# Patterns for the two CSV fields. Each may be unquoted or double-quoted.
_ID_FIELD_PATTERN = r'\A("?)([0-9a-f]{64})\1\z'
_NUMBER_FIELD_PATTERN = r'\A("?)([0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\1\z'


def read_predictions(
    spark: SparkSession, path: str, partition_schema: Sequence[str] = ()
) -> DataFrame:
    """Read prediction files, failing on any malformed line."""
    schema = ", ".join(["customer_id string", "prediction double", *partition_schema])
    # Use NUL as the null marker so that an empty id is not read back as null.
    return spark.read.csv(path, schema, header=True, mode="FAILFAST", nullValue="\0")


def write_predictions(
    store: TableStore,
    name: str,
    predictions: DataFrame,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write predictions as CSV, optionally partitioned by ``partition_by``, and return the rows read back."""
    output_df = predictions.select(
        *partition_by, col("customer_id").alias("customer_ID"), "prediction"
    )
    create_overwrite_writer(output_df, partition_by).csv(
        store.path(name),
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    partition_schema = [
        f"{column} {data_type}"
        for column, data_type in output_df.dtypes
        if column in partition_by
    ]
    stored_df = read_predictions(store.spark, store.path(name), partition_schema)
    return stored_df.select(*partition_by, "customer_id", "prediction")


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files partitioned by ``algorithm`` and ``fold``, adding a ``line_id`` that increases within a file."""
    # Split on line feeds only, so a stray carriage return is validated as part of its line.
    lines_df = spark.read.text(path, lineSep="\n").select(
        *_FILE_KEYS,
        col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    numbered_df = sort_into_blocks(
        lines_df, [], ["file_path", "file_block_start", "row"]
    )
    return materialize(
        numbered_df.select(col("position").alias("line_id"), *_FILE_KEYS, "line_text")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate each ``line_text`` independently, so a malformed line never affects adjacent lines.

    Valid lines get ``customer_id`` and ``prediction`` instead of their text. All other lines get a reason in ``fault``
    ('header' for the header row). One trailing carriage return is allowed; nothing is trimmed or case-folded.
    """
    text, fields, customer_id, prediction = map(
        col, ("text", "fields", "customer", "number")
    )
    error_reason = (
        when(text.isNull() | (text == ""), "empty line")
        .when(text == HEADER, "header")
        .when(size(fields) != 2, "not two fields")
        .when(customer_id == "", "bad customer id")
        .when(prediction.isNull(), "bad number")
        .when(prediction > 1, "prediction above 1")
    )
    is_valid = col("fault").isNull()
    return (
        lines_df.withColumn("text", regexp_replace("line_text", r"\r\z", ""))
        .withColumn("fields", split(text, ",", 3))
        .withColumn("customer", regexp_extract(get(fields, 0), _ID_FIELD_PATTERN, 2))
        .withColumn(
            "number",
            regexp_extract(get(fields, 1), _NUMBER_FIELD_PATTERN, 2).try_cast("double"),
        )
        .withColumn("fault", error_reason)
        .select(
            "line_id",
            *_FILE_KEYS,
            when(~is_valid, col("line_text")).alias("line_text"),
            "fault",
            when(is_valid, customer_id).alias("customer_id"),
            when(is_valid, prediction).alias("prediction"),
        )
    )


def get_latest_valid_predictions(parsed_df: DataFrame) -> DataFrame:
    """Return the valid line with the highest ``line_id`` for each file and customer."""
    latest_df = parsed_df.groupBy(*_FILE_KEYS, "customer_id").agg(
        F.max("line_id").alias("line_id"),
        max_by("prediction", "line_id").alias("prediction"),
    )
    # Invalid lines form one group per file. Filtering them before the aggregation would parse every line twice.
    return latest_df.filter("prediction IS NOT NULL")


def with_status(parsed_df: DataFrame) -> DataFrame:
    """Add each parsed line's ``status``: accepted, superseded, header or rejected."""
    accepted_df = get_latest_valid_predictions(parsed_df).select(
        "line_id", lit(True).alias("wins")
    )
    status = (
        when(col("fault") == "header", "header")
        .when(col("fault").isNotNull(), "rejected")
        .when(col("wins"), "accepted")
        .otherwise("superseded")
    )
    return (
        parsed_df.join(accepted_df, "line_id", "left")
        .withColumn("status", status)
        .drop("wins")
    )
