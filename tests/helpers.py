"""Brute-force reference implementations and helpers for comparing result tables."""

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from riskloom.definitions import get_sql_definition
from riskloom.schema import TABLE_COLUMNS


def to_pandas(df):
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def make_modified_data_dir(source_dir, folder, **transforms):
    """Mirror ``source_dir`` in ``folder``, applying a transform to each named table or omitting it if given None."""
    folder.mkdir()
    for name in TABLE_COLUMNS:
        if name not in transforms:
            (folder / f"{name}.parquet").symlink_to(f"{source_dir}/{name}.parquet")
        elif transforms[name]:
            pq.write_table(
                transforms[name](pq.read_table(f"{source_dir}/{name}.parquet")),
                folder / f"{name}.parquet",
            )
    return str(folder)


def get_file_mtimes(folder):
    """Return the modification time of each part file under a directory."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def query(folder, sql):
    """Run SQL in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


@cache
def defined_result(folder, job):
    """Return the expected result of a job by running its SQL definition."""
    return query(folder, get_sql_definition(job))


def _to_sorted_pandas(table):
    pdf = table.to_pandas()
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pdf.sort_values(
        [field.name for field in fields_floats_last], ignore_index=True
    )


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order, and that ``actual`` contains no NaN."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert not any(
        pc.any(pc.is_nan(column)).as_py()
        for column in actual.columns
        if pa.types.is_floating(column.type)
    )
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-11
    )


def read_labelled_statements(folder):
    """Read the raw training statements, inner-joined to their customer labels."""
    return query(
        folder, "FROM train_statements JOIN train_labels USING (customer_id)"
    ).to_pandas()


def rank_metric_from_targets(targets):
    """Compute the rank metric from labels sorted by descending predicted risk."""
    targets = np.asarray(targets)
    weights = np.where(targets == 0, 20, 1)
    n_defaults = targets.sum()
    total_weight = weights.sum()
    capture_rate = targets[weights.cumsum() <= total_weight // 25].sum() / n_defaults
    gini = (
        weights * (targets.cumsum() / n_defaults - weights.cumsum() / total_weight)
    ).sum()
    return (
        capture_rate
        + gini / (10 * (len(targets) - n_defaults) * (total_weight - 19) / total_weight)
    ) / 2


def rank_metric_from_scores(scores):
    """Compute the rank metric from a pandas DataFrame of scores."""
    return rank_metric_from_targets(
        scores.sort_values(["prediction", "customer_id"], ascending=[False, True])[
            "target"
        ]
    )


def reference_roc_auc(scores):
    """Compute ROC AUC from a pandas DataFrame as the fraction of correctly ranked (positive, negative) pairs."""
    positives, negatives = (
        scores["prediction"][scores["target"] == target].to_numpy() for target in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
