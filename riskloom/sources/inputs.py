"""Readers for the input tables, each stored as a ``NAME.parquet`` file or directory under a data directory."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from riskloom.functions.arrays import quote
from riskloom.operators.columns import union_with_tag
from riskloom.operators.importance import mean_permutation_importance
from riskloom.panel import Panel
from riskloom.schema import (
    SPLITS,
    STATEMENT_COLUMNS,
    TABLE_COLUMNS,
    check_columns,
    check_split,
    to_ddl,
)
from riskloom.sources.predictions import read_raw_lines
from riskloom.sources.store import exists, fingerprint_files


@dataclass(frozen=True)
class Inputs:
    """Reads the tables in a data directory, normalizing column names to lowercase.

    ``data_dir`` may be a comma-separated list of directories. Each table is read from the last one that contains
    it, so the output of one job can be used as the input of the next.
    """

    spark: SparkSession
    data_dir: str
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def _locate(self, *names: str) -> str:
        search_dirs = [
            directory.rstrip("/")
            for directory in reversed(str(self.data_dir).split(","))
        ]
        for path in (
            f"{directory}/{name}" for directory in search_dirs for name in names
        ):
            if exists(self.spark, path):
                return path
        raise FileNotFoundError(f"there is no {' or '.join(names)} in {self.data_dir}")

    def _parquet(self, name: str) -> DataFrame:
        """Read a Parquet table, listing its files only once so that all steps of a job see the same files."""
        if name not in self._opened:
            df = self.spark.read.parquet(self._locate(f"{name}.parquet"))
            lowercase_columns = [column.lower() for column in df.columns]
            self._opened.setdefault(
                name,
                df if lowercase_columns == df.columns else df.toDF(*lowercase_columns),
            )
        return self._opened[name]

    def stamp(self, *names: str) -> str:
        """Return a fingerprint that changes whenever any file in the named tables changes."""
        return fingerprint_files(
            self.spark,
            *(self._locate(f"{name}.parquet", f"{name}.csv") for name in names),
        )

    def table(self, name: str, *optional_columns: str) -> DataFrame:
        """Read a table with its declared schema, plus any ``optional_columns`` that are present.

        Raises ``SchemaError`` if a declared column is missing or has the wrong type.
        """
        df = self._parquet(name)
        expected_types = TABLE_COLUMNS[name]
        check_columns(df, expected_types, name)
        columns = [
            *expected_types,
            *(column for column in optional_columns if column in df.columns),
        ]
        return df if df.columns == columns else df.select(columns)

    def labels(self) -> DataFrame:
        """Read the labels from Parquet or from CSV with a header."""
        path = self._locate("train_labels.parquet", "train_labels.csv")
        if path.endswith(".parquet"):
            return self.table("train_labels")
        schema = to_ddl(TABLE_COLUMNS["train_labels"])
        return self.spark.read.csv(
            path, schema, header=True, enforceSchema=False, mode="FAILFAST"
        )

    def submission_lines(self) -> DataFrame:
        """Read raw prediction lines from their Parquet table or from ``submissions/algorithm=NAME/fold=NUMBER``."""
        path = self._locate("submission_lines.parquet", "submissions")
        return (
            self.table("submission_lines")
            if path.endswith(".parquet")
            else read_raw_lines(self.spark, path)
        )

    def statements(self, split: str) -> DataFrame:
        """Read a split's statement table with all available features.

        String dates are parsed. If there is no ``statement_id`` column, it is generated by hashing all columns,
        so only identical rows count as duplicates.
        """
        df = self._parquet(f"{check_split(split)}_statements")
        if ("s_2", "string") in df.dtypes:
            df = df.withColumn("s_2", to_date("s_2"))
        if {"customer_id", "s_2", "statement_id"} - set(df.columns) == {"statement_id"}:
            # xxhash64 skips nulls, so also hash a null flag for each column.
            hash_args = ", ".join(
                f"{name}, {name} IS NULL" for name in map(quote, df.columns)
            )
            df = df.selectExpr(f"xxhash64({hash_args}) AS statement_id", "*")
        return df

    def statement_stream(self, split: str, files_per_batch: int) -> DataFrame:
        """Read a split's statement table as a file stream with the declared schema."""
        path = self._locate(f"{check_split(split)}_statements.parquet")
        reader = self.spark.readStream.schema(to_ddl(STATEMENT_COLUMNS)).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # Braces turn the path into a glob, so it can match a single file as well as a directory.
        return reader.parquet(path.removesuffix("parquet") + "{parquet}")

    def panel(self, split: str) -> Panel:
        """Load a split as a panel. Raises ``SchemaError`` if a key, date or categorical column is missing."""
        return Panel.of(self.statements(split))

    def joint_panel(self) -> Panel:
        """Union train and test into one panel keyed by ``split`` and ``customer_id``."""
        return Panel.of(
            union_with_tag(
                {split: self.statements(split) for split in SPLITS}, "split"
            ),
            ("split", "customer_id"),
        )

    def saved_folds(self, *algorithms: str) -> DataFrame:
        """Return each labelled customer's ``target`` and validation ``fold`` from the algorithms' earlier runs."""
        scores_df = self.table("validation_scores").filter(
            col("algorithm").isin(*algorithms)
        )
        return (
            scores_df.select("customer_id", "algorithm", "fold")
            .distinct()
            .join(self.labels(), "customer_id")
        )

    def permutation_means(self) -> DataFrame:
        """Return each feature's ``mean_diff`` per algorithm, from per-fold reports or from precomputed means."""
        path = self._locate("permutation_reports.parquet", "permutation_means.parquet")
        if path.endswith("means.parquet"):
            return self._parquet("permutation_means")
        return mean_permutation_importance(self.table("permutation_reports"))

    def tree_inputs(self) -> DataFrame:
        """Read the distinct input features of each algorithm's saved tree models."""
        return self.table("tree_inputs").distinct()

    def tree_nodes(self) -> DataFrame:
        """Read the nodes of the saved tree models, including their infinity handling rule if present."""
        return self.table("tree_nodes", "infinity_as")

    def scorecard_bins(self, scorecard: str) -> DataFrame:
        """Read the bins of the saved 'history' or 'latest' scorecard, with a ``fold`` column if they are per fold."""
        return (
            self.table("scorecard_bins", "fold")
            .filter(col("scorecard") == scorecard)
            .drop("scorecard")
        )

    def saved_bins(self, scorecard: str, fold: int = 0) -> DataFrame:
        """Read a scorecard's bins for known values, filtered to ``fold`` unless all folds share the same bins."""
        bins_df = self.scorecard_bins(scorecard).filter("bin_no >= 0")
        return (
            bins_df.filter(col("fold") == fold).drop("fold")
            if "fold" in bins_df.columns
            else bins_df
        )

    def scorecard_weights(self, scorecard: str) -> DataFrame:
        """Read the per-fold coefficients of the saved 'history' or 'latest' scorecard."""
        return (
            self.table("scorecard_weights")
            .filter(col("scorecard") == scorecard)
            .drop("scorecard")
        )
