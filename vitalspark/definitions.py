"""Reference SQL definitions of the job results, stored in the ``sql`` directory next to each job.

The queries are written for DuckDB, use windows over entire recordings and are not designed to scale. They
specify each job's expected output, and the tests compare the jobs against them. A first line of the form
``-- uses: a, b`` declares the other definitions that a query reads as tables.
"""

from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of the results that have a SQL definition."""
    return sorted(_SQL_FILES)


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    first_line = sql.splitlines()[0]
    dependencies = (
        first_line.removeprefix(DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(DEPENDENCY_PREFIX)
        else []
    )
    return {
        table: body
        for dependency in dependencies
        for table, body in _resolve_dependencies(dependency.strip()).items()
    } | {name: sql}


def build_query(name: str) -> str:
    """Build a self-contained query for a result, with dependencies as CTEs and input tables referenced by name."""
    ctes = ",\n".join(
        f"{table} AS (\n{body})" for table, body in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
