"""Ranks and running totals over groups of any size.

A window function would send a whole group to one task. Here the rows are range-partitioned and sorted instead,
which distributes large groups, even those with many ties, across tasks. The sorted rows are split into blocks,
and only the per-block totals are accumulated sequentially.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from riskloom.operators.skew import join_lookup
from riskloom.runtime import materialize

# A block holds at most 2^BLOCK_BITS rows.
BLOCK_BITS = 16


def sort_into_blocks(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Sort by (``group_cols``, ``order``) and add monotonically increasing ``position`` and ``block`` columns.

    Positions are consecutive within a block. ``order`` must be unique within a group. The range boundaries
    are resampled on every evaluation, so materialize the result before reading it twice.
    """
    sorted_df = rows.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    indexed_df = sorted_df.withColumn("position", monotonically_increasing_id())
    return indexed_df.withColumn("block", shiftright("position", BLOCK_BITS))


def position_in_block() -> Column:
    """Return a row's ``position`` relative to the start of its block."""
    return col("position").bitwiseAND((1 << BLOCK_BITS) - 1).cast("int")


def compute_block_offsets(
    block_totals: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return each block's ``measures`` with their sums over prior blocks (``before_*``) and the group (``total_*``)."""
    block_window = Window.partitionBy(*group_cols).orderBy("block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return block_totals.select(
        *group_cols,
        "block",
        *measures,
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in measures),
    )


def running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive cumulative sum (``cum_NAME``) and group total (``total_NAME``).

    Measures must be non-null integers. The rows are shuffled once: the tasks that sort them also compute the
    cumulative sums within each block, whereas a window function would need a second shuffle by block.
    """
    cum_cols = [f"cum_{name}" for name in measures]
    block_keys = [*group_cols, "block"]

    def cumsum_within_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_run_id = None
        carry = dict.fromkeys(cum_cols, 0)
        for batch in filter(len, batches):
            run_ids = batch["run"].to_numpy()
            is_run_start = np.append(
                run_ids[0] != last_run_id, run_ids[1:] != run_ids[:-1]
            )
            for name in cum_cols:
                values = batch[name].to_numpy()
                totals = values.cumsum()
                totals -= np.append(-carry[name], (totals - values)[is_run_start])[
                    is_run_start.cumsum()
                ]
                batch, carry[name] = (
                    batch.set_column(batch.schema.get_field_index(name), name, totals),
                    totals[-1],
                )
            last_run_id = run_ids[-1]
            yield batch.drop_columns("run")

    initial_values = {
        f"cum_{name}": measure.cast("bigint") for name, measure in measures.items()
    }
    sorted_df = sort_into_blocks(rows, group_cols, order).withColumns(initial_values)
    cumsum_df = materialize(
        sorted_df.withColumn("run", xxhash64(*block_keys)).mapInArrow(
            cumsum_within_blocks, sorted_df.schema
        )
    )
    totals = cumsum_df.groupBy(*block_keys).agg(
        *(max_by(f"cum_{name}", "position").alias(name) for name in measures)
    )
    offsets = compute_block_offsets(totals, group_cols, list(measures)).drop(*measures)
    return join_lookup(cumsum_df, offsets, block_keys).select(
        *rows.columns,
        *(
            (col(f"before_{name}") + col(f"cum_{name}")).alias(f"cum_{name}")
            for name in measures
        ),
        *(f"total_{name}" for name in measures),
    )


def with_id_order(customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Add ``id_order``, a numeric surrogate key with the same sort order as the unique ``key``.

    Jobs that rank the same customers hundreds of times use this 8-byte value as the tiebreaker instead of the id.
    """
    indexed_df = sort_into_blocks(customers, [], [key])
    return materialize(
        indexed_df.withColumnRenamed("position", "id_order").drop("block")
    )
