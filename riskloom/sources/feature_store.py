"""Storage for wide feature tables: plain or encoded per split, and labelled data partitioned by fold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions.arrays import quote
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.history import is_indicator
from riskloom.runtime import create_local_dataframe
from riskloom.schema import SchemaError, check_split
from riskloom.sources.store import TableStore, fingerprint_files
from riskloom.sources.wide_parquet import (
    WideRows,
    map_stored_batches,
    read_features,
    write_wide,
)

_FOLDS_TABLE = "folds"
_LABEL_COLUMNS = ("customer_id", "target")

# Derived features have high cardinality and are never filtered on. Dictionary encoding and statistics for
# thousands of columns would more than double the write time.
WIDE_TABLE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


@dataclass(frozen=True)
class FeatureStore:
    """Stores one column per feature, so that any tool can read the tables with column pruning."""

    store: TableStore
    compression: str = "snappy"

    @staticmethod
    def _name(split: str, encoded: bool) -> str:
        return f"features/{'encoded' if encoded else 'plain'}/{check_split(split)}"

    def _write(
        self,
        name: str,
        features: DataFrame | FeatureTable,
        partition_by: Sequence[str],
        fingerprint: str | None,
    ) -> DataFrame:
        wide_tables = [
            WideRows.of(features),
            *(features.derivations if isinstance(features, FeatureTable) else ()),
        ]
        if partition_by:
            wide_tables = [
                wide._replace(rows=wide.rows.sortWithinPartitions(*partition_by))
                for wide in wide_tables
            ]
        table, *sources = wide_tables
        stored_df = write_wide(
            self.store, name, table, partition_by, self.compression, sources
        )
        if fingerprint is not None:
            self.store.mark(name, fingerprint)
        return stored_df

    def write_table(
        self, name: str, table: FeatureTable, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a feature table under ``name``, and return the stored table."""
        return self._write(name, table, partition_by, None)

    def count_present(self, name: str, names: Sequence[str]) -> DataFrame:
        """Count the non-null values of each feature in ``names``, in a table written by ``write_table``."""

        def count_non_null(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = pa.array(
                [len(column) - column.null_count for column in batch.columns[1:]],
                pa.int64(),
            )
            return pa.record_batch(
                {"feature": pa.array(names, pa.string()), "n_present": counts}
            )

        counts_df = map_stored_batches(
            self.store,
            name,
            ["customer_id", *names],
            count_non_null,
            "feature string, n_present bigint",
        )
        return counts_df.groupBy("feature").agg(F.sum("n_present").alias("n_present"))

    def write(
        self,
        split: str,
        features: DataFrame | FeatureTable,
        encoded: bool = False,
        fingerprint: str | None = None,
    ) -> DataFrame:
        """Overwrite a split's history features, and return the stored table."""
        return self._write(self._name(split, encoded), features, (), fingerprint)

    def has(
        self, split: str, encoded: bool = False, fingerprint: str | None = None
    ) -> bool:
        """Return whether the split's table is fully written and matches ``fingerprint``, if given."""
        return self.store.has(self._name(split, encoded), fingerprint)

    def read(self, split: str, encoded: bool = False) -> DataFrame:
        """Read a split's plain or dummy-encoded history features."""
        return self.store.read(self._name(split, encoded))

    def names(self, split: str, encoded: bool = False) -> list[str]:
        """Return the feature names of a stored table."""
        return [
            name for name in self.read(split, encoded).columns if name != "customer_id"
        ]

    def load(
        self,
        split: str,
        encoded: bool = False,
        names: Sequence[str] | None = None,
        ids: Sequence[str] = ("customer_id",),
    ) -> FeatureTable:
        """Load the named features (all by default) and the ``ids`` columns as a ``FeatureTable`` for modelling."""
        names = self.names(split, encoded) if names is None else names
        return read_features(self.store, self._name(split, encoded), names, ids)

    def write_folds(
        self, table: FeatureTable, fingerprint: str | None = None
    ) -> FoldTable:
        """Write a labelled table partitioned by ``fold``, storing each customer once and avoiding a shuffle."""
        return FoldTable(self._write(_FOLDS_TABLE, table, ["fold"], fingerprint))

    def has_folds(self, fingerprint: str | None = None) -> bool:
        """Return whether the folds table is fully written and matches ``fingerprint``, if given."""
        return self.store.has(_FOLDS_TABLE, fingerprint)

    def read_folds(self) -> FoldTable:
        """Read the table written by ``write_folds``."""
        return FoldTable(self.store.read(_FOLDS_TABLE))

    def fold_stamp(self, fold: int) -> str | None:
        """Return a fingerprint of the files in the ``fold`` partition, or None if the fold has no customers."""
        return (
            fingerprint_files(
                self.store.spark, self.store.path(f"{_FOLDS_TABLE}/fold={fold}")
            )
            if self._holds(fold)
            else None
        )

    def load_fold(self, fold: int, names: Sequence[str]) -> FeatureTable:
        """Load ``target`` and the named features for the validation set of ``fold``, reading only its partition.

        A missing indicator column represents an unseen category or the baseline (lowest) one, and is filled with 0.
        """
        if self._holds(fold):
            df = self.store.read(f"{_FOLDS_TABLE}/fold={fold}")
            missing = sorted(set(names) - set(df.columns))
            if unknown := [name for name in missing if not is_indicator(name)]:
                raise SchemaError(f"the fold store lacks {', '.join(unknown)}")
        else:
            df, missing = (
                create_local_dataframe(
                    self.store.spark, [], "customer_id string, target int"
                ),
                names,
            )
        feature_exprs = (
            f"0 AS {quote(name)}" if name in missing else quote(name) for name in names
        )
        return FeatureTable.from_wide(
            df.selectExpr(*_LABEL_COLUMNS, *feature_exprs), names, _LABEL_COLUMNS
        )

    def _holds(self, fold: int) -> bool:
        if not self.has_folds():
            raise FileNotFoundError(f"there is no fold store in {self.store.root}")
        return str(fold) in self.store.partitions(_FOLDS_TABLE, "fold")


@dataclass(frozen=True, eq=False)
class FoldTable:
    """A stored table that is partitioned by ``fold``."""

    rows: DataFrame

    def validation_rows(self, fold: int) -> DataFrame:
        """Return the validation set for ``fold``. Partition pruning skips the other folds' files."""
        return self.rows.filter(col("fold") == fold)

    def training_rows(self, fold: int) -> DataFrame:
        """Return the training set for ``fold``: the customers in all other folds."""
        return self.rows.filter(col("fold") != fold)
