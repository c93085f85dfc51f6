"""History feature sources: computed from the statements, or read from tables written by an upstream job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from riskloom.operators.encoding import get_encoded_history_names
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.history import build_history_catalogue, history_table
from riskloom.operators.skew import join_lookup
from riskloom.sources.feature_store import FeatureStore
from riskloom.sources.inputs import Inputs
from riskloom.sources.store import TableStore, fingerprint_files


class HistoryFeatures(Protocol):
    """Provides the plain or dummy-encoded history features of both splits."""

    def names(self, encoded: bool) -> list[str]:
        """Return all plain or all encoded feature names."""

    def train_ids(self) -> DataFrame:
        """Return the ``customer_id`` of every train customer, possibly with duplicates."""

    def table(
        self,
        split: str,
        encoded: bool,
        names: Sequence[str],
        customers_df: DataFrame | None = None,
    ) -> FeatureTable:
        """Return a split's named features. If given, ``customers_df`` filters the customers and adds its columns."""

    def stamp(self) -> str:
        """Return a fingerprint that changes whenever the source files change."""


@dataclass(frozen=True)
class ComputedFeatures(HistoryFeatures):
    """Computes features on demand, reading only the required statement columns."""

    inputs: Inputs

    def names(self, encoded):
        if encoded:
            return get_encoded_history_names(self.inputs.joint_panel())
        return list(build_history_catalogue(self.inputs.panel("train")))

    def train_ids(self):
        return self.inputs.statements("train").select("customer_id")

    def table(self, split, encoded, names, customers_df=None):
        return history_table(self.inputs.panel(split), names, customers_df)

    def stamp(self):
        return self.inputs.stamp("train_statements", "test_statements")


@dataclass(frozen=True)
class StoredFeatures(HistoryFeatures):
    """Reads only the requested columns from the feature store, without scanning the statements."""

    store: FeatureStore

    def names(self, encoded):
        return self.store.names("train", encoded)

    def train_ids(self):
        return self.store.read("train", encoded=not self.store.has("train")).select(
            "customer_id"
        )

    def table(self, split, encoded, names, customers_df=None):
        table = self.store.load(split, encoded, names)
        return (
            table
            if customers_df is None
            else table.with_rows(join_lookup(table.rows, customers_df, ["customer_id"]))
        )

    def stamp(self):
        return fingerprint_files(
            self.store.store.spark, self.store.store.path("features/{plain,encoded}")
        )


def get_history_features(inputs: Inputs, features_dir: str | None) -> HistoryFeatures:
    """Return a source that reads features from ``features_dir`` if given, and otherwise computes them.

    ``features_dir`` holds the output of ``build_feature_tables`` and ``encode_feature_tables``.
    """
    if features_dir is None:
        return ComputedFeatures(inputs)
    return StoredFeatures(FeatureStore(TableStore.at(inputs.spark, features_dir)))
