"""Python worker helpers for slicing Arrow batches to a bounded size and caching objects across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

# Intermediate arrays are many times larger than the input text, so limit how much text a task processes at once.
TEXT_SLICE_BYTES = 2 << 20


def get_partition_count(total: int | None, partition_size: int) -> int:
    """Return the number of partitions of at most ``partition_size`` needed to hold ``total`` (at least 1)."""
    return max(1, -(-(total or 0) // partition_size))


def get_task_count(spark: SparkSession, n_groups: int, groups_per_task: int) -> int:
    """Return a task count targeting ``groups_per_task``, increased if cores would otherwise be idle."""
    return max(
        get_partition_count(n_groups, groups_per_task),
        min(n_groups, spark.sparkContext.defaultParallelism),
    )


def hash_partition_id(n_partitions: int | Column, *keys: str | Column) -> Column:
    """Hash ``keys`` to an id below ``n_partitions``. It is deterministic, so task retries assign rows identically."""
    return pmod(xxhash64(*keys), lit(n_partitions))


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each costing at most ``limit`` plus the cost of its first row."""
    splits = np.flatnonzero(np.diff(np.cumsum(costs, dtype=np.int64) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(costs)])
        if start < stop
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``TEXT_SLICE_BYTES`` of text. Individual texts are never split."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        for row_slice in slice_by_cost(byte_lengths, TEXT_SLICE_BYTES):
            yield batch[row_slice]


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


class WorkerLocal:
    """An object built lazily from broadcast arguments, once per Python worker, and cached across tasks.

    The arguments must be plain data of a fixed size, such as a vocabulary.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
