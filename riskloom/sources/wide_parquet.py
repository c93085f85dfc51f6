"""Columnar encoding and decoding of Parquet tables with thousands of columns.

Spark's Parquet writer calls every column's encoder for every row, which is slow at this width. This module keeps values
packed in arrays until a task has buffered a file's rows, then encodes the file with Arrow. Spark still writes, commits
and reads the bytes, so any file system that it supports will work, and retried tasks leave no orphan files.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.functions.arrays import quote
from riskloom.functions.vectorized import (
    to_list_array,
    to_numpy_matrix,
    to_numpy_vector,
    rows_per_slice,
    slice_batches,
)
from riskloom.operators.feature_table import (
    DeferredFeatures,
    FeatureTable,
    matrix_to_arrow_arrays,
)
from riskloom.runtime import resolve_hadoop_path, rename
from riskloom.sources.store import TableStore, create_overwrite_writer

# Maximum values per file (64 MB before compression). A task buffers one file at a time.
FILE_CELLS = 8_000_000

# Also cap the rows per file, because ids take more space than values in tables with few features.
FILE_ROWS = 250_000

# Fall back to Spark's Parquet reader for tables with larger files, which other writers may have produced.
MAX_FETCHED_BYTES = 96 << 20

# Parquet's trailing magic bytes. Spark's text writer completes each file by appending them as the line separator.
_MAGIC = "PAR1"

# The Parquet footer metadata key that Spark reads its schema from.
_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"

# Spark codec names mapped to their Arrow equivalents, where they differ.
_ARROW_CODECS = {"uncompressed": "none", "lz4_raw": "lz4"}

_NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")

# Spark sorts each task's output by partition unless this setting lets it keep one file open per partition.
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 64

# Reference-counts this module's override of the setting, with one session entry per active write that relies on it.
_unsorted_writes: list[SparkSession] = []
_conf_lock = threading.Lock()


class WideRows(NamedTuple):
    """A table with the logical ``schema``, most of whose columns are packed into the ``arrays`` columns of ``rows``.

    ``spread`` takes one such array and its length and unpacks it into columns.
    """

    rows: DataFrame
    schema: StructType
    arrays: dict[str, Sequence[str]]
    spread: Callable[[pa.ListArray, int], Sequence[pa.Array]]

    @classmethod
    def of(cls, table: DataFrame | FeatureTable, key: str = "customer_id") -> WideRows:
        """Create an instance from a DataFrame or a FeatureTable."""
        return (
            cls.of_features(table)
            if isinstance(table, FeatureTable)
            else cls.of_columns(table, key)
        )

    @classmethod
    def of_features(cls, table: FeatureTable) -> WideRows:
        """Return the packed representation of ``table.wide()``."""
        types = list(table.types.values())
        parsed_types = {
            data_type: StructType.fromDDL(data_type) for data_type in set(types)
        }
        feature_fields = (
            StructField(name, parsed_types[data_type])
            for name, data_type in table.types.items()
        )
        schema = StructType(
            [*(table.rows.schema[name] for name in table.ids), *feature_fields]
        )
        return cls(
            table.rows,
            schema,
            {"values": table.names},
            lambda lists, _: matrix_to_arrow_arrays(to_numpy_matrix(lists), types),
        )

    @classmethod
    def of_columns(cls, wide_df: DataFrame, key: str) -> WideRows:
        """Losslessly pack all numeric columns except ``key`` into one uniquely named array per data type."""
        passthrough_columns = []
        arrays = {}
        suffix = uuid.uuid4().hex
        for name, data_type in wide_df.dtypes:
            is_packed = name != key and data_type in _NUMBER_TYPES
            (
                arrays.setdefault(f"{data_type}_{suffix}", [])
                if is_packed
                else passthrough_columns
            ).append(name)
        array_exprs = [
            f"array({', '.join(map(quote, names))}) AS {array}"
            for array, names in arrays.items()
        ]
        return cls(
            wide_df.selectExpr(*map(quote, passthrough_columns), *array_exprs),
            wide_df.schema,
            arrays,
            _unpack_list_array,
        )

    def joined(self, other: WideRows, key: str, kind: str) -> WideRows:
        """Sort-merge join two tables created by ``of_columns``."""
        fields = [
            self.schema[key],
            *(field for field in [*self.schema, *other.schema] if field.name != key),
        ]
        joined_df = self.rows.hint("merge").join(other.rows, key, kind)
        return WideRows(
            joined_df,
            StructType(fields),
            self.arrays | other.arrays,
            _unpack_list_array,
        )

    def unpacked(self) -> DataFrame:
        """Unpack the arrays created by ``of_columns`` back into individual columns."""
        element_exprs = {
            name: f"{array}[{index}]"
            for array, names in self.arrays.items()
            for index, name in enumerate(names)
        }
        columns = (
            f"{element_exprs.get(name, quote(name))} AS {quote(name)}"
            for name in self.schema.names
        )
        return self.rows.selectExpr(*columns)


def _unpack_list_array(lists: pa.ListArray, width: int) -> list[pa.Array]:
    """Losslessly unpack equal-length lists into one array per position. A null list yields null in every array."""
    flattened = lists.flatten()
    is_valid = to_numpy_vector(lists.is_valid())
    flat_values = to_numpy_vector(flattened.fill_null(0))
    valid_rows = slice(None) if is_valid.all() else is_valid
    values = np.zeros((len(lists), width), flat_values.dtype)
    null_mask = np.ones((len(lists), width), bool)
    values[valid_rows], null_mask[valid_rows] = flat_values.reshape(
        -1, width
    ), to_numpy_vector(flattened.is_null()).reshape(-1, width)
    return [
        pa.array(column, mask=mask)
        for column, mask in zip(values.T.copy(), null_mask.T.copy())
    ]


def _max_rows_per_file(width: int) -> int:
    return max(min(FILE_CELLS // width, FILE_ROWS), 1)


def _runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Split each batch into runs of consecutive rows with equal ``keys``, yielding the key values and the run."""
    for batch in batches:
        offset = 0
        for key_values, group in groupby(batch.select(keys).to_pylist()):
            run = batch.slice(offset, len(list(group)))
            offset += run.num_rows
            yield key_values, run


def _split_into_files(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_rows: int
) -> Iterator[pa.Table]:
    """Yield one table per output file, each containing at most ``max_rows`` consecutive rows with equal ``keys``."""
    for _, runs in groupby(_runs(batches, keys), lambda run: run[0]):
        buffer, capacity = [], max_rows
        for _, run in runs:
            while run.num_rows:
                buffer.append(run.slice(0, capacity))
                run, capacity = (
                    run.slice(buffer[-1].num_rows),
                    capacity - buffer[-1].num_rows,
                )
                if not capacity:
                    yield pa.Table.from_batches(buffer)
                    buffer, capacity = [], max_rows
        if buffer:
            yield pa.Table.from_batches(buffer)


def _serialize_parquet(table: pa.Table, spark_schema: str, codec: str) -> pa.Buffer:
    # Skip dictionary encoding and statistics, since derived features rarely repeat and are never filtered on.
    sink = pa.BufferOutputStream()
    options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    with pq.ParquetWriter(sink, table.schema, compression=codec, **options) as writer:
        writer.write_table(table)
        writer.add_key_value_metadata({_SCHEMA_KEY: spark_schema})
    return sink.getvalue()


def _encode_files(
    table: WideRows,
    file_schema: StructType,
    partition_by: Sequence[str],
    codec: str,
    source: DeferredFeatures | None,
) -> DataFrame:
    """Return one row per Parquet file, with its partition values and its content without the trailing magic bytes."""
    df, _, arrays, unpack = table
    names = file_schema.names
    spark_schema = file_schema.json()
    max_rows = _max_rows_per_file(len(file_schema))

    def encode(chunk: pa.Table) -> pa.RecordBatch:
        columns = dict(zip(chunk.column_names, chunk.columns))
        for array, packed_names in arrays.items():
            columns.update(
                zip(
                    packed_names,
                    unpack(chunk[array].combine_chunks(), len(packed_names)),
                )
            )
        content = _serialize_parquet(
            pa.table([columns[name] for name in names], names), spark_schema, codec
        )
        offsets = pa.py_buffer(np.array([0, content.size - len(_MAGIC)], np.int32))
        payload = pa.Array.from_buffers(pa.string(), 1, [None, offsets, content])
        return pa.record_batch(
            [*(chunk[key].chunk(0)[:1] for key in partition_by), payload],
            [*partition_by, "line"],
        )

    schema = StructType(
        [*(df.schema[key] for key in partition_by), StructField("line", StringType())]
    )
    if source is None:
        return df.mapInArrow(
            lambda batches: map(
                encode, _split_into_files(batches, partition_by, max_rows)
            ),
            schema,
        )
    df, input_columns, compute = source

    def compute_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, rows_per_slice(len(arrays["values"]))):
            yield batch.drop_columns(input_columns).append_column(
                "values", to_list_array(compute(batch))
            )

    return df.mapInArrow(
        lambda batches: map(
            encode, _split_into_files(compute_features(batches), partition_by, max_rows)
        ),
        schema,
    )


@contextmanager
def _disable_write_sort(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers to skip the pre-write partition sort, unless the session sets its own limit."""
    with _conf_lock:
        if (
            owns_setting := spark in _unsorted_writes
            or int(spark.conf.get(_MAX_OPEN_FILES_KEY)) <= 0
        ):
            spark.conf.set(_MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES)
            _unsorted_writes.append(spark)
    try:
        yield
    finally:
        with _conf_lock:
            if owns_setting:
                _unsorted_writes.remove(spark)
                if spark not in _unsorted_writes:
                    spark.conf.unset(_MAX_OPEN_FILES_KEY)


def write_wide(
    store: TableStore,
    name: str,
    table: WideRows,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
    sources: Sequence[DeferredFeatures] = (),
) -> DataFrame:
    """Write ``table``, overwriting any existing table of that name, and read it back with partition columns last.

    A new file starts whenever the ``partition_by`` values change, so sort each task's rows by them first. If a feature
    table's ``sources`` are given, the encoding tasks compute the features from them, so Spark never materializes them.
    """
    file_schema = StructType(
        [field for field in table.schema if field.name not in partition_by]
    ).toNullable()
    codec = _ARROW_CODECS.get(compression.lower(), compression)
    encoded_dfs = (
        _encode_files(table, file_schema, partition_by, codec, source)
        for source in sources or [None]
    )
    writer = create_overwrite_writer(
        reduce(DataFrame.union, encoded_dfs), partition_by
    ).option("maxRecordsPerFile", 1)
    with _disable_write_sort(store.spark) if partition_by else nullcontext():
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).text(
            store.path(name), "none", _MAGIC
        )

    file_system, root = resolve_hadoop_path(store.spark, store.path(name))
    pending_dirs = [root]
    while pending_dirs:
        for status in file_system.listStatus(directory := pending_dirs.pop()):
            path = status.getPath()
            if status.isDirectory():
                pending_dirs.append(path)
            if status.isDirectory() or not path.getName().endswith(".txt"):
                continue
            if not status.getLen():
                # The first task writes a file even if it has no rows, and an empty table needs one for its schema.
                stream = file_system.create(path)
                stream.write(
                    _serialize_parquet(
                        to_arrow_schema(file_schema).empty_table(),
                        file_schema.json(),
                        codec,
                    ).to_pybytes()
                )
                stream.close()
            rename(
                file_system,
                path,
                directory.suffix(f"/{path.getName().removesuffix('.txt')}.parquet"),
            )
    file_system.create(root.suffix("/_SUCCESS")).close()
    return store.spark.read.schema(table.schema).parquet(store.path(name))


def map_stored_batches(
    store: TableStore,
    name: str,
    columns: Sequence[str],
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``compute`` to non-empty batches of a stored table's ``columns``, which must not be partition columns.

    Files are read in full, so this is best suited to reading most of the columns.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                yield from parquet_file.iter_batches(
                    _max_rows_per_file(len(columns)), columns=columns, use_threads=False
                )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (compute(batch.select(columns)) for batch in batches if batch.num_rows)

    files_df = store.spark.read.format("binaryFile").load(store.path(name))
    if (files_df.agg(F.max("length")).first()[0] or 0) > MAX_FETCHED_BYTES:
        return (
            store.read(name)
            .selectExpr(*map(quote, columns))
            .mapInArrow(process_batches, schema)
        )
    return files_df.select("content").mapInArrow(
        lambda batches: process_batches(decode(batches)), schema
    )


def read_features(
    store: TableStore, name: str, features: Sequence[str], ids: Sequence[str]
) -> FeatureTable:
    """Read a stored table as ``FeatureTable.from_wide`` would, pruning columns unless most of them are requested."""
    stored_df = store.read(name)
    if 2 * len(features) <= len(stored_df.columns):
        return FeatureTable.from_wide(stored_df, features, ids)
    types = dict(stored_df.dtypes)

    def pack_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = dict(zip(batch.column_names, batch.columns))
        values = np.empty((len(features), batch.num_rows))
        for row, feature in zip(values, features):
            row[:] = to_numpy_vector(columns[feature])
        return pa.record_batch(
            [*(columns[column] for column in ids), to_list_array(values.T)],
            [*ids, "values"],
        )

    schema = ", ".join(
        [
            *(f"{quote(column)} {types[column]}" for column in ids),
            "values array<double>",
        ]
    )
    packed_df = map_stored_batches(
        store, name, list(dict.fromkeys([*ids, *features])), pack_features, schema
    )
    return FeatureTable(packed_df, {feature: types[feature] for feature in features})
