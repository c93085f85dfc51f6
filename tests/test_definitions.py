"""Test that every job with a SQL definition returns exactly the same rows as that definition."""

import pytest

from riskloom.cli import JOBS
from riskloom.definitions import list_defined_jobs
from tests.helpers import assert_same_rows, defined_result


@pytest.mark.parametrize("job", list_defined_jobs())
def test_job_matches_sql_definition_on_full_width_tables(spark, tables, job):
    assert_same_rows(JOBS[job](spark, tables), defined_result(tables, job))
