"""Upserts by key on plain Parquet, with a cost that scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from riskloom.operators.skew import join_lookup
from riskloom.runtime import cached, collect_small, create_local_dataframe
from riskloom.sources.store import TableStore

# Compact a layer with all newer layers once they total this fraction of its row count. Layer sizes then decrease
# geometrically, which keeps the layer count low and rewrites each row only a few times per layer.
COMPACTION_RATIO = 0.5

BUCKET_ROWS = 250_000


class Layer(NamedTuple):
    """A directory of rows with unique keys, hash-bucketed by the first key. The bucket count is a power of two."""

    name: str
    n_rows: int
    n_buckets: int


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table, made up of a base layer and delta layers that override it.

    An upsert scans only the buckets containing its keys and writes only the changed rows as a new layer. Compaction
    merges layers into one with a bucket per ``bucket_rows`` rows, so the bucket count doubles as the table grows.

    Each commit writes a new directory and then a manifest of the layers. Stored data is immutable, so an interruption
    at any point leaves the table consistent as of the last upsert. Keys must not be null.
    """

    store: TableStore
    keys: tuple[str, ...]
    options: Mapping[str, str] = field(default_factory=dict)
    bucket_rows: int = BUCKET_ROWS

    def next_version(self) -> int:
        """The lowest version that has not been committed; 0 for a table that does not exist yet."""
        return self._last_commit()[0] + 1

    def layers(self) -> list[Layer]:
        """Return the current layers, oldest first."""
        version, step = self._last_commit()
        if version < 0:
            return []
        manifest = collect_small(
            self.store.read(f"manifests/{version}-{step}"), "the layers"
        ).sort_values("place")
        return [Layer(*layer) for _, *layer in manifest.itertuples(index=False)]

    def read(self) -> DataFrame | None:
        """Return the current snapshot, or None if nothing has been written."""
        layers = self.layers()
        return self._merged(layers) if layers else None

    def upsert(
        self,
        version: int,
        affected_df: DataFrame,
        compute_updates: Callable[[DataFrame | None], DataFrame],
    ) -> None:
        """Upsert the rows that ``compute_updates`` derives from the current rows, then compact if needed.

        ``affected_df`` must contain every value of the first key that may change. ``compute_updates`` receives the
        stored rows matching those values. Already committed versions are skipped, so replays are idempotent.
        """
        if version < self.next_version():
            return
        layers, name = self.layers(), f"{version}-0"
        with cached(affected_df.select(self.keys[0]).distinct()) as keys_df:
            delta = self._write(
                name,
                compute_updates(self._merged(layers, keys_df) if layers else None),
                keys_df.count(),
            )
        layers += [delta] if delta.n_rows or not layers else []
        self._commit(name, layers)
        for index, layer in enumerate(layers[:-1]):
            if (
                sum(newer.n_rows for newer in layers[index + 1 :])
                >= COMPACTION_RATIO * layer.n_rows
            ):
                return self.compact(index)

    def compact(self, first: int = 0) -> None:
        """Merge the layers from index ``first`` onward into one. A single-layer table is read without a join."""
        layers, (version, step) = self.layers(), self._last_commit()
        if len(to_merge := layers[first:]) > 1:
            name = f"{version}-{step + 1}"
            n_rows = sum(layer.n_rows for layer in to_merge)
            self._commit(
                name,
                [*layers[:first], self._write(name, self._merged(to_merge), n_rows)],
            )

    def obsolete_folders(self) -> list[str]:
        """List the layer directories replaced by compaction, which can be deleted once their readers finish."""
        committed = self.store.child("manifests").names()
        current = {layer.name for layer in self.layers()}
        return [
            self.store.path(f"rows/{name}") for name in committed if name not in current
        ]

    def _last_commit(self) -> tuple[int, ...]:
        names = self.store.child("manifests").names()
        if not all("-" in name for name in names):
            raise ValueError(
                f"the table in {self.store.root} has no layers; build it again in a new folder"
            )
        return max(
            (tuple(map(int, name.split("-"))) for name in names), default=(-1, 0)
        )

    def _commit(self, name: str, layers: Sequence[Layer]) -> None:
        rows = [(index, *layer) for index, layer in enumerate(layers)]
        manifest_df = create_local_dataframe(
            self.store.spark,
            rows,
            "place int, name string, n_rows bigint, n_buckets int",
        )
        self.store.write(f"manifests/{name}", manifest_df.coalesce(1))

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(n_buckets)).alias("bucket")

    def _write(self, name: str, rows: DataFrame, expected_rows: int) -> Layer:
        n_buckets = 1 << (max(expected_rows - 1, 0) // self.bucket_rows).bit_length()
        if not self.store.has("columns"):
            self.store.write("columns", rows.limit(0))
        bucketed_df = rows.select("*", self._bucket(n_buckets)).hint(
            "rebalance", "bucket"
        )
        return Layer(
            name,
            self.store.write(
                f"rows/{name}", bucketed_df, ["bucket"], **self.options
            ).count(),
            n_buckets,
        )

    def _scan(self, layer: Layer, hashes: Iterable[int] | None) -> DataFrame:
        buckets = set(map(int, self.store.partitions(f"rows/{layer.name}", "bucket")))
        if hashes is not None:
            buckets &= {key_hash % layer.n_buckets for key_hash in hashes}
        paths = [
            self.store.path(f"rows/{layer.name}/bucket={bucket}")
            for bucket in sorted(buckets)
        ]
        return (
            self.store.spark.read.parquet(*paths)
            if paths
            else self.store.read("columns")
        )

    def _merged(
        self, layers: Sequence[Layer], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key. Only delta keys are aggregated, and the base is not shuffled if they are few.

        Rows whose first key is not in ``keys_df`` are filtered out before aggregating, however large the deltas are.
        """
        hashes = None if keys_df is None else self._finest_buckets(layers, keys_df)
        scans = (
            self._scan(layer, hashes).withColumn("_layer", lit(index))
            for index, layer in enumerate(layers)
        )
        df = reduce(DataFrame.unionByName, scans)
        if keys_df is not None:
            df = join_lookup(df, keys_df, self.keys[:1], "left_semi")
        if len(layers) > 1:
            latest_layer_df = (
                df.filter("_layer > 0")
                .groupBy(*self.keys)
                .agg(F.max("_layer").alias("_newest"))
            )
            df = join_lookup(df, latest_layer_df, self.keys, "left").filter(
                "_layer = coalesce(_newest, 0)"
            )
        return df.drop("_layer", "_newest")

    def _finest_buckets(self, layers: Sequence[Layer], keys_df: DataFrame) -> list[int]:
        bucket_col = self._bucket(max(layer.n_buckets for layer in layers))
        return collect_small(keys_df.select(bucket_col).distinct(), "the buckets")[
            "bucket"
        ].tolist()
