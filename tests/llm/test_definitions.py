"""Test that corpus queries expressible in SQL return the same rows as their SQL definitions."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from riskloom.llm import queries
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "job", ["substring_dedup", "exact_top_products", "ranked_search"]
)
def test_query_matches_sql_definition(spark, tables, job):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(str(Path(tables) / f"{name}.parquet")).create_view(
                name
            )
        expected = pa.table(connection.sql(queries.get_sql_definition(job)))
    assert_same_rows(getattr(queries, job)(spark, tables), expected)
