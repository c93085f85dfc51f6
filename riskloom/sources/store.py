"""A directory of named Parquet tables on any file system that Spark supports."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from riskloom.functions.arrays import quote
from riskloom.runtime import resolve_hadoop_path, new_scratch_path


def _glob(spark: SparkSession, pattern: str) -> list:
    file_system, path = resolve_hadoop_path(spark, pattern)
    return [status.getPath() for status in file_system.globStatus(path) or []]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    return bool(_glob(spark, path))


def compute_fingerprint(*parts: object) -> str:
    """Return a short hash that identifies a result's inputs, such as settings, names and other fingerprints."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Fingerprint all data files under ``paths`` by path, size and modification time, without reading them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return compute_fingerprint(
        *files_df.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def create_overwrite_writer(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Create a writer that overwrites the whole table and writes ``_SUCCESS``, regardless of session defaults."""
    return (
        rows.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


@dataclass(frozen=True)
class TableStore:
    """Named tables under ``root``. A table is considered to exist only once its write has been committed.

    A table can be marked with a fingerprint of its inputs, so that a rerun reuses it only if they are unchanged.
    Overwriting the table removes its fingerprint markers.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, directory: str | None) -> TableStore:
        """Return a store rooted at ``directory``, or at a new path in the shared scratch directory if it is None."""
        return cls(
            spark,
            (
                str(directory).rstrip("/")
                if directory
                else new_scratch_path(spark, "output")
            ),
        )

    def path(self, name: str) -> str:
        """Return the path of the table or subdirectory ``name``, which must be inside the store."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name a place inside {self.root}")
        return f"{self.root}/{name}"

    def location(self, name: str) -> str:
        """Return the fully qualified URI of ``name``, as required by a catalog."""
        file_system, path = resolve_hadoop_path(self.spark, self.path(name))
        return file_system.makeQualified(path).toString()

    def child(self, name: str) -> TableStore:
        """Return a store rooted at the subdirectory ``name``."""
        return TableStore(self.spark, self.path(name))

    def has(self, name: str, fingerprint: str | None = None) -> bool:
        """Return whether the table is fully written and, if ``fingerprint`` is given, marked with it."""
        return exists(
            self.spark,
            self.path(
                f"{name}/_SUCCESS"
                if fingerprint is None
                else f"{name}/_FROM_{fingerprint}"
            ),
        )

    def mark(self, name: str, fingerprint: str) -> None:
        """Write a marker file that records the input fingerprint of a committed table."""
        file_system, path = resolve_hadoop_path(
            self.spark, self.path(f"{name}/_FROM_{fingerprint}")
        )
        file_system.create(path).close()

    def marks(self, name: str) -> list[str]:
        """List the fingerprints recorded for a table."""
        return [
            marker.getName().removeprefix("_FROM_")
            for marker in _glob(self.spark, self.path(f"{name}/_FROM_*"))
        ]

    def partitions(self, name: str, column: str) -> list[str]:
        """List the values of the partition column ``column`` from the table's directory names."""
        return [
            directory.getName().partition("=")[2]
            for directory in _glob(self.spark, self.path(f"{name}/{column}=*"))
        ]

    def names(self) -> list[str]:
        """Return the sorted names of the committed tables directly under ``root``."""
        return sorted(
            marker.getParent().getName()
            for marker in _glob(self.spark, self.path("*/_SUCCESS"))
        )

    def read(self, name: str) -> DataFrame:
        """Read a stored table."""
        return self.spark.read.parquet(self.path(name))

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Write ``rows``, overwriting any existing table of that name, and return the stored table."""
        create_overwrite_writer(rows, partition_by).options(**options).parquet(
            self.path(name)
        )
        return self._read_like(name, rows)

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows``, and return the whole table."""
        writer = (
            rows.hint("rebalance", *partition_by)
            .write.mode("overwrite")
            .partitionBy(*partition_by)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path(name))
        return self._read_like(name, rows)

    def _read_like(self, name: str, rows: DataFrame) -> DataFrame:
        stored_df = self.spark.read.schema(rows.schema).parquet(self.path(name))
        return (
            stored_df
            if stored_df.columns == rows.columns
            else stored_df.selectExpr(*map(quote, rows.columns))
        )

    def resume(
        self, name: str, fingerprint: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the stored table, building and writing it first unless it is already marked with ``fingerprint``."""
        if not self.has(name, fingerprint):
            self.write(name, build())
            self.mark(name, fingerprint)
        return self.read(name)
