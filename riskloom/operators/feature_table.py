"""A table of thousands of features, packed into one array per row."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, posexplode_outer, transform

from riskloom.functions.arithmetic import replace_infinity
from riskloom.functions.arrays import (
    constant_array,
    pack_columns,
    select_elements,
    quote,
    unpack_element,
)
from riskloom.functions.vectorized import (
    to_list_array,
    to_numpy_matrix,
    map_columns,
    rounded,
    rows_per_slice,
)
from riskloom.runtime import checkpoint
from riskloom.schema import SchemaError

_NUMPY_TYPES = {
    "tinyint": np.int8,
    "smallint": np.int16,
    "int": np.int32,
    "bigint": np.int64,
    "float": np.float32,
    "double": np.float64,
}


class DeferredFeatures(NamedTuple):
    """A deferred feature computation: ``compute`` derives each batch's values from the ``consumed`` columns."""

    rows: DataFrame
    consumed: Sequence[str]
    compute: Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True, eq=False)
class FeatureTable:
    """A DataFrame with a packed ``values`` array and a few non-feature columns, such as customer ID and label.

    ``types`` maps each feature name, in array order, to its data type when unpacked. With packed features,
    query planning and code generation cost the same regardless of the feature count, so jobs expand them
    into columns only for storage or display.

    A table created by ``derived`` retains its ``derivations`` until it is transformed, so a writer can compute
    the features in the same tasks that encode them.
    """

    rows: DataFrame
    types: Mapping[str, str]
    derivations: Sequence[DeferredFeatures] = ()

    @classmethod
    def derived(
        cls, source: DeferredFeatures, types: Mapping[str, str]
    ) -> FeatureTable:
        """Build a table from ``source``, replacing its input columns with the computed features."""
        (df, input_columns, compute), batch_size = source, rows_per_slice(len(types))
        df = map_columns(
            df,
            input_columns,
            "values array<double>",
            lambda batch: [to_list_array(compute(batch))],
            batch_size,
        )
        return cls(df, types, [source])

    @classmethod
    def from_wide(
        cls, wide_df: DataFrame, names: Sequence[str], ids: Sequence[str]
    ) -> FeatureTable:
        """Pack the feature columns ``names`` of a wide DataFrame, passing the ``ids`` columns through."""
        types = dict(wide_df.dtypes)
        return cls(
            wide_df.select(*ids, pack_columns(wide_df, names).alias("values")),
            {name: types[name] for name in names},
        )

    @property
    def names(self) -> tuple[str, ...]:
        """The feature names, in array order."""
        return tuple(self.types)

    @property
    def ids(self) -> list[str]:
        """The names of the non-feature columns."""
        return [column for column in self.rows.columns if column != "values"]

    def slots(self, names: Iterable[str]) -> list[int]:
        """Return the array indices of the named features."""
        slot_by_name = {name: slot for slot, name in enumerate(self.types)}
        try:
            return [slot_by_name[name] for name in names]
        except KeyError as exc:
            raise SchemaError(f"the feature table lacks {exc.args[0]}") from None

    def with_rows(self, rows: DataFrame) -> FeatureTable:
        """Wrap a filtered or extended DataFrame in a table with the same feature schema."""
        return FeatureTable(rows, self.types)

    def union(self, other: FeatureTable) -> FeatureTable:
        """Union two tables that have the same features."""
        derivations = (
            [*self.derivations, *other.derivations]
            if self.derivations and other.derivations
            else ()
        )
        return FeatureTable(self.rows.unionByName(other.rows), self.types, derivations)

    def checkpoint(self) -> FeatureTable:
        """Checkpoint the table to avoid recomputation in jobs that read it repeatedly."""
        return self.with_rows(checkpoint(self.rows))

    def select(self, names: Sequence[str]) -> FeatureTable:
        """Select the named features in the given order."""
        if tuple(names) == self.names:
            return self
        selected_df = self.rows.withColumn(
            "values", select_elements("values", self.slots(names))
        )
        return FeatureTable(selected_df, {name: self.types[name] for name in names})

    def replace_infinite(self, replacement: float | None) -> FeatureTable:
        """Replace positive and negative infinity with ``replacement``, or with missing values if it is None."""
        fill_value = math.nan if replacement is None else float(replacement)
        cleaned = transform("values", lambda value: replace_infinity(value, fill_value))
        return self.with_rows(self.rows.withColumn("values", cleaned))

    def rounded(self, places: int) -> FeatureTable:
        """Round all values so that floating-point error does not break equality."""

        def round_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            return [to_list_array(rounded(to_numpy_matrix(batch["values"]), places))]

        batch_size = rows_per_slice(len(self.types))
        return self.with_rows(
            map_columns(
                self.rows, ["values"], "values array<double>", round_batch, batch_size
            )
        )

    def cells(self) -> DataFrame:
        """Explode to one row per input row and feature, with the feature's index ``slot`` and value ``x``."""
        # posexplode_outer stops the optimizer from evaluating the array a second time to filter out empty arrays.
        explode = posexplode_outer if self.types else posexplode
        exploded_df = self.rows.select(*self.ids, explode("values").alias("slot", "x"))
        return exploded_df.withColumn("x", unpack_element("x"))

    def by_column(
        self, columns: Sequence[str], suffix_types: Mapping[str, str]
    ) -> DataFrame:
        """Unpivot to one row per input row and source column, with the column's index ``slot`` and name ``feature``.

        ``x_SUFFIX`` holds the feature ``COLUMN_SUFFIX``, and is null where the table has no such feature.
        """
        slot_by_name = {name: slot for slot, name in enumerate(self.types)}
        output_exprs = []
        for suffix, data_type in suffix_types.items():
            slots = [slot_by_name.get(f"{column}_{suffix}", -1) for column in columns]
            value_expr = f"get(values, from_json('{slots}', 'array<int>')[slot])"
            output_exprs.append(
                f"CAST(nanvl({value_expr}, NULL) AS {data_type}) AS {quote(f'x_{suffix}')}"
            )
        exploded_df = self.rows.select(
            "*", posexplode(constant_array(columns, "string")).alias("slot", "feature")
        )
        return exploded_df.selectExpr(
            *map(quote, self.ids), "slot", "feature", *output_exprs
        )

    def wide(self) -> DataFrame:
        """Return a wide DataFrame with one typed column per feature and null for missing values."""
        if not self.types:
            return self.rows.drop("values")
        return expand_feature_columns(
            self.rows,
            ["values"],
            self.types,
            lambda batch: to_numpy_matrix(batch["values"]),
        )


def expand_feature_columns(
    rows: DataFrame,
    input_columns: Sequence[str],
    types: Mapping[str, str],
    compute: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Replace ``input_columns`` with one typed column per column of the matrix returned by ``compute``."""
    data_types = list(types.values())
    schema = ", ".join(
        f"{quote(name)} {data_type}" for name, data_type in types.items()
    )
    return map_columns(
        rows,
        input_columns,
        schema,
        lambda batch: matrix_to_arrow_arrays(compute(batch), data_types),
    )


def matrix_to_arrow_arrays(matrix: np.ndarray, types: Sequence[str]) -> list[pa.Array]:
    """Convert the matrix columns to Arrow arrays of the given types, mapping NaN to null."""
    columns = np.array(matrix.T, order="C")
    null_masks = np.isnan(columns)
    np.copyto(columns, 0, where=null_masks)
    return [
        pa.array(x.astype(_NUMPY_TYPES[data_type], copy=False), mask=mask)
        for x, mask, data_type in zip(columns, null_masks, types)
    ]
