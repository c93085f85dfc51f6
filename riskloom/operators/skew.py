"""Skew-aware joins and row splitting for data where a hot key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from riskloom.runtime import materialize

# Row limit for broadcasting a narrow table, equivalent to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Maximum number of keys embedded in the query plan as a local relation.
MAX_LISTED_KEYS = 10_000

# Maximum number of keys that are also pushed down as an IN filter.
_MAX_FILTER_KEYS = 100

# A key with more rows than this is a hot key, too large for a single join task.
HOT_KEY_ROWS = 100_000

# Maximum size, in 64-bit words, of the broadcast bitmap that flags duplicate keys by hash.
MARK_WORDS = 500_000


def _find_hot_keys(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("group_rows"))
        .filter(col("group_rows") > size)
    )


def _collect_keys(keys_df: DataFrame, limit: int) -> tuple[DataFrame, pa.Table]:
    """Collect the first ``limit`` keys as both a broadcast local relation and an Arrow table."""
    table = keys_df.limit(limit).toArrow()
    return broadcast(keys_df.sparkSession.createDataFrame(table, keys_df.schema)), table


def _prefilter_by_keys(
    rows: DataFrame, keys: Sequence[str], values: pa.Table
) -> DataFrame:
    """Filter on a small key set before the join, so that predicate pushdown can skip non-matching row groups."""
    if values.num_rows <= _MAX_FILTER_KEYS:
        for key in keys:
            rows = rows.filter(col(key).isin(values[key].to_pylist()))
    return rows


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a narrow ``lookup`` with one row per key, as an inner, left, semi or anti join.

    The lookup is counted and broadcast if it is small enough. Otherwise the hottest keys use a broadcast
    join against their few lookup rows, and only the remaining rows are shuffled.
    """
    keys = list(keys)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), keys, how)
    hot_keys, key_values = _collect_keys(
        _find_hot_keys(rows, keys, HOT_KEY_ROWS).orderBy(desc("group_rows")),
        MAX_LISTED_KEYS,
    )
    if key_values.num_rows == 0:
        return rows.join(lookup, keys, how)
    hot_lookup = broadcast(lookup.join(hot_keys, keys, "left_semi"))
    hot_joined_df = (
        _prefilter_by_keys(rows, keys, key_values)
        .join(hot_keys, keys, "left_semi")
        .join(hot_lookup, keys, how)
    )
    return (
        rows.join(hot_keys, keys, "left_anti")
        .join(lookup, keys, how)
        .unionByName(hot_joined_df)
    )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those in groups of at most ``size`` rows and those in larger groups (None if there are none).

    Rows in the larger groups also get their group size as ``group_rows``. Finding those groups reads only the
    key columns and shuffles only counts.
    """
    keys = list(keys)
    hot_keys = _find_hot_keys(rows, keys, size)
    broadcast_keys, key_values = _collect_keys(hot_keys, MAX_LISTED_KEYS + 1)
    if key_values.num_rows == 0:
        return rows, None
    if key_values.num_rows <= MAX_LISTED_KEYS:
        return rows.join(broadcast_keys, keys, "left_anti"), _prefilter_by_keys(
            rows, keys, key_values
        ).join(broadcast_keys, keys)
    hot_keys = materialize(hot_keys)
    return join_lookup(rows, hot_keys, keys, "left_anti"), join_lookup(
        rows, hot_keys, keys
    )


def split_by_key_uniqueness(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with guaranteed unique keys and possible duplicates. Only key hashes are shuffled.

    Bitmap collisions can flag unique keys as duplicates. These false positives are rare until millions of keys repeat.
    """

    def get_bit_position(key_hash: Column) -> tuple[Column, Column]:
        return pmod(shiftright(key_hash, 6), lit(MARK_WORDS)), key_hash.bitwiseAND(
            63
        ).cast("int")

    duplicate_hashes = _find_hot_keys(
        rows.select(xxhash64(*keys).alias("key_hash")), ["key_hash"], 1
    )
    bit_positions = duplicate_hashes.select(*get_bit_position(col("key_hash"))).toDF(
        "_word", "bit"
    )
    bitmap = materialize(
        bit_positions.groupBy("_word").agg(expr("bit_or(shiftleft(1L, bit)) AS _marks"))
    )
    word_idx, bit_idx = get_bit_position(xxhash64(*keys))
    joined_df = rows.join(broadcast(bitmap), word_idx == col("_word"), "left")
    maybe_duplicate = getbit(coalesce("_marks", lit(0)), bit_idx) == 1
    return joined_df.filter(~maybe_duplicate).drop(*bitmap.columns), joined_df.filter(
        maybe_duplicate
    ).drop(*bitmap.columns)
