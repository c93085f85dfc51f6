"""Expressions that pack numeric columns into a single array to keep query plans small on wide tables.

In a packed array, both null and NaN mean missing; tasks read it as a NumPy matrix with NaN for missing values.
Outputs use only null. Expressions over hundreds of columns are built as SQL strings, which takes one JVM call
instead of thousands.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    expr,
    from_json,
    lit,
    nanvl,
    posexplode,
    size,
    transform,
)

_FLOAT_SAFE_TYPES = {"tinyint", "smallint", "float"}
_COLUMNS_PER_GROUP = 48


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null_sql(name: str, data_type: str) -> str:
    """Return a SQL expression for the column with any NaN replaced by null."""
    if data_type in ("float", "double"):
        return f"nanvl({quote(name)}, CAST(NULL AS {data_type}))"
    return quote(name)


def pack_columns(df: DataFrame, columns: Sequence[str]) -> Column:
    """Pack ``columns`` into an array of floats if the cast is lossless, or of doubles otherwise."""
    dtypes = dict(df.dtypes)
    item_type = (
        "float"
        if all(dtypes[name] in _FLOAT_SAFE_TYPES for name in columns)
        else "double"
    )
    items = [
        (
            quote(name)
            if dtypes[name] == item_type
            else f"CAST({quote(name)} AS {item_type})"
        )
        for name in columns
    ]
    return (
        expr(f"array({', '.join(items)})") if items else constant_array([], item_type)
    )


def unpack_element(element: Column | str) -> Column:
    """Cast a packed array element to double, converting NaN to null."""
    value = col(element) if isinstance(element, str) else element
    return nanvl(value.cast("double"), lit(None))


def unpivot(
    df: DataFrame,
    columns: Sequence[str],
    to_array: Callable[[Sequence[str]], Column],
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format, returning ``id_cols``, the column index ``slot`` and the value ``x``.

    Columns are processed in groups. Each group's scan reads only its own columns and is narrow enough for
    whole-stage codegen to fuse it with the downstream aggregation.
    """
    group_dfs = [
        df.select(
            *id_cols,
            posexplode(to_array(columns[start : start + _COLUMNS_PER_GROUP])).alias(
                "place", "x"
            ),
        ).select(*id_cols, (col("place") + start).alias("slot"), "x")
        for start in range(0, max(len(columns), 1), _COLUMNS_PER_GROUP)
    ]
    return reduce(DataFrame.union, group_dfs)


def missing_flags(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a boolean array marking which of ``columns`` are null or NaN in each row."""
    dtypes = dict(df.dtypes)
    return expr(
        f"array({', '.join(f'{nan_to_null_sql(name, dtypes[name])} IS NULL' for name in columns)})"
    )


def missing_count(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the null or NaN values across ``columns`` in each row."""
    return size(array_remove(missing_flags(df, columns), False))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is a single plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def get_name_at(names: Iterable[str], index_col: str = "slot") -> Column:
    """Look up the entry of ``names`` at the index in ``index_col``."""
    return constant_array(names, "string")[col(index_col)]


def select_elements(array_col: str, indices: Iterable[int]) -> Column:
    """Select the elements of an array column at the given indices."""
    index_array = constant_array(indices, "int")
    # The outer lambda binds the array once. Without it, the optimizer may inline the expression that
    # produces the array into the inner lambda and re-evaluate it for every index.
    return transform(
        array(array_col), lambda arr: transform(index_array, lambda i: arr[i])
    )[0]
