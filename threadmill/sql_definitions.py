"""Equivalent DuckDB SQL definitions of each job's result, over the same tables.

A job's definition is stored next to its code as ``sql/<job name>.sql``. It may depend on the shared views
in ``operators/sql``, declared on its first line, e.g. ``-- uses: checked_lines``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

_USES_PREFIX = "-- uses:"


def build_sql_definition(job: Callable) -> str | None:
    """Build a self-contained SQL statement for the job's result, or return None if it has no SQL equivalent."""
    sql_file = resources.files(job.__module__) / "sql" / f"{job.__name__}.sql"
    if not sql_file.is_file():
        return None
    query = sql_file.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    """Return the shared views that a query uses, directly or transitively, in dependency order."""
    views: dict[str, str] = {}
    names = (
        query.splitlines()[0].removeprefix(_USES_PREFIX).split()
        if query.startswith(_USES_PREFIX)
        else []
    )
    for name in names:
        view_sql = (
            resources.files("threadmill.operators") / "sql" / f"{name}.sql"
        ).read_text(encoding="utf-8")
        views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
