"""Reference SQL definitions for jobs with deterministic results.

The definitions are stored in a ``sql`` directory next to the jobs. They run on DuckDB against the input tables and
favour clarity over speed. Tests compare each job's output with its definition. A ``-- uses: a, b`` header on the
first line includes ``sql/shared/a.sql`` and ``b.sql`` as CTEs with those names.
"""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable

_USES_PREFIX = "-- uses:"


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> dict[str, str]:
    header = sql.splitlines()[0]
    for name in (
        header.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if header.startswith(_USES_PREFIX)
        else ()
    ):
        if name not in dependencies:
            shared_sql = (
                files("riskloom.plans") / "sql" / "shared" / f"{name}.sql"
            ).read_text()
            _collect_dependencies(shared_sql, dependencies)
            dependencies[name] = shared_sql
    return dependencies


def _build_standalone_query(sql: str) -> str:
    ctes = ",\n".join(
        f"{name} AS (\n{query})"
        for name, query in _collect_dependencies(sql, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _find_definition_files() -> dict[str, Traversable]:
    return {
        path.name.removesuffix(".sql"): path
        for package in ("riskloom.plans", "riskloom.streaming")
        for path in (files(package) / "sql").iterdir()
        if path.name.endswith(".sql")
    }


def list_defined_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(_find_definition_files())


def get_sql_definition(job_name: str) -> str:
    """Return the job's SQL definition as a self-contained query."""
    return _build_standalone_query(_find_definition_files()[job_name].read_text())
