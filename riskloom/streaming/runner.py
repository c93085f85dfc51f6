"""Run a streaming query over all available data, storing its checkpoint alongside its output."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.runtime import cached
from riskloom.sources.store import TableStore
from riskloom.sources.upsert import BUCKET_ROWS, UpsertTable

FILES_PER_BATCH = 1_000

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys`` across all micro-batches.

    ``dropDuplicates`` shuffles all rows with the same key to one task, so deduplicate locally first to limit skew.
    """
    keys = list(keys)

    def deduplicate_locally(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_locally, stream_df.schema).dropDuplicates(
        keys
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is already configured. State for every statement id would not fit on heap."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def run_available_now(writer: DataStreamWriter, store: TableStore) -> None:
    """Process all available data, resuming from the checkpoint in ``store``."""
    with _use_rocksdb_state_store(store.spark):
        query = (
            writer.option("checkpointLocation", store.path("progress"))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def upsert_stream(
    stream_df: DataFrame,
    store: TableStore,
    keys: Sequence[str],
    compute_updates: Callable[[DataFrame, DataFrame | None], DataFrame],
    output_mode: str = "append",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Upsert ``compute_updates(batch_df, stored_df)`` into a keyed table for each micro-batch, and return the table.

    The batch id is used as the table version, so a batch replayed after a restart is applied only once.
    ``batch_df`` must contain the first key column, and ``stored_df`` holds the stored rows that match on it.
    """
    table = UpsertTable(store.child("table"), tuple(keys), bucket_rows=bucket_rows)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            # Already upserted, but stateful operators commit their state only once the batch is fully consumed.
            batch_df.count()
        else:
            with cached(batch_df):
                table.upsert(
                    batch_id,
                    batch_df,
                    lambda stored_df: compute_updates(batch_df, stored_df),
                )

    run_available_now(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(upsert_batch), store
    )
    snapshot_df = table.read()
    if snapshot_df is None:
        raise FileNotFoundError("no statement file has arrived yet")
    return snapshot_df
