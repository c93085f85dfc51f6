"""Session-level utilities for the shared scratch directory, small local DataFrames and concurrent jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

import pandas as pd
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Row limit for collecting models, bin tables and name lists, none of which grow with the number of customers.
MAX_COLLECTED_ROWS = 5_000_000

MAX_CONCURRENT_JOBS = 10

# Maps each DataFrame returned by ``materialize`` or ``checkpoint`` to its scratch directory.
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI or path string."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def rename(file_system: Any, path: Any, new_path: Any) -> None:
    """Rename a Hadoop path, raising ``OSError`` if the file system signals failure by returning false."""
    if not file_system.rename(path, new_path):
        raise OSError(f"could not rename {path} to {new_path}")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to every executor.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/riskloom-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This computes the result once, truncates its lineage, protects it against executor loss and gives the
    optimizer size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _scratch_tables[materialized_df] = path
    return materialized_df


def delete_materialized(df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` or ``checkpoint`` result, which must not be read afterwards.

    This is a no-op for any other DataFrame.
    """
    if scratch_dir := _scratch_tables.pop(df, None):
        file_system, path = resolve_hadoop_path(df.sparkSession, scratch_dir)
        file_system.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with a reliable checkpoint, which avoids the cost of Parquet encoding for long arrays."""
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _scratch_tables[checkpointed_df] = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_small(
    rows: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> pd.DataFrame:
    """Collect a small DataFrame to pandas, raising instead of truncating if it exceeds ``limit`` rows."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"{description} has more than {limit:,} rows")
    return table.to_pandas()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence] | pd.DataFrame, schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    if isinstance(rows, pd.DataFrame):
        table = pa.Table.from_pandas(rows, arrow_schema, preserve_index=False)
    else:
        table = pa.Table.from_pylist(
            [dict(zip(spark_schema.names, row)) for row in rows], arrow_schema
        )
    return spark.createDataFrame(table, spark_schema)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so that independent Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> list[Any]:
    """Run independent actions concurrently, and return their results in argument order."""
    return map_concurrently(spark, lambda action: action(), actions)
