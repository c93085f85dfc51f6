"""The bridge between packed array columns and NumPy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Rows per matrix. At 4,000 doubles a row this is 32 MB, which bounds a task's temporary arrays.
MAX_SLICE_ROWS = 1024

# Steps that hold many temporary arrays at once keep each to this many values, which is 8 MB.
MAX_SLICE_CELLS = 1 << 20

PACKED_RECORDS_SCHEMA = "page bigint, records binary"


def rows_per_slice(width: int) -> int:
    """How many rows of so many values stay within both bounds of a slice."""
    return max(min(MAX_SLICE_CELLS // max(width, 1), MAX_SLICE_ROWS), 1)


def slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int = MAX_SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty batches of bounded size."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def to_numpy_vector(column: pa.Array) -> np.ndarray:
    """A scalar column as a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def to_numpy_matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long arrays as a matrix of doubles."""
    flat = to_numpy_vector(column.flatten())
    return flat.astype(np.float64, copy=False).reshape(
        len(column), len(flat) // len(column)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column with one array per row."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, pa.array(matrix.ravel())
    )


def pack_records(pages: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Records that are sorted by page as one row per ``page``, whose ``records`` are shuffled as plain bytes."""
    firsts = np.flatnonzero(np.diff(pages, prepend=-1))
    offsets = (np.append(firsts, len(pages)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    return pa.record_batch(
        {
            "page": pages[firsts],
            "records": pa.Array.from_buffers(pa.binary(), len(firsts), buffers),
        }
    )


def unpack_records(parcels: pa.Table, record: np.dtype) -> np.ndarray:
    """All records in rows of ``as_parcels``."""
    return np.frombuffer(b"".join(parcels["records"].to_pylist()), record)


def rounded(values: np.ndarray, places: int) -> np.ndarray:
    """``round_decimals`` on an array."""
    scale = 10.0**places
    with np.errstate(over="ignore"):
        scaled = np.abs(values) * scale
    return np.where(
        scaled < 2.0**52, np.sign(values) * np.floor(scaled + 0.5) / scale + 0.0, values
    )


def find_unrounded_edges(edges: np.ndarray, places: int) -> np.ndarray:
    """For each finite edge, the lowest number that is ``rounded`` to it or above, found by bisection."""
    finite = np.where(np.isfinite(edges), edges, 0)
    reach = 2 * 10.0**-places
    below = np.nextafter(finite - reach, -np.inf)
    reaching = finite + reach
    for _ in range(np.finfo(float).bits):
        middle = below + (reaching - below) / 2
        reaches = rounded(middle, places) >= finite
        below = np.where(reaches, below, middle)
        reaching = np.where(reaches, middle, reaching)
    return np.where(np.isfinite(edges), reaching, edges)


def map_columns(
    rows: DataFrame,
    consumed: Sequence[str],
    produced: str,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    at_once: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Replace the ``consumed`` columns by those of the schema string ``produced``, ``at_once`` rows at a time."""
    kept = [field for field in rows.schema if field.name not in consumed]
    kept_names = [field.name for field in kept]
    schema = StructType(kept + StructType.fromDDL(produced).fields)
    names = schema.names

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, at_once):
            yield pa.RecordBatch.from_arrays(
                [*batch.select(kept_names).columns, *compute(batch)], names
            )

    return rows.mapInArrow(apply, schema)
