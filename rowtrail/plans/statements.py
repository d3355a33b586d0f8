"""Reference SQL for the queries, stored in ``.sql`` files next to their modules and run by the tests."""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_duckdb_sql(query: Callable) -> str | None:
    """Return a query's equivalent DuckDB SQL, which reads views named after the tables, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
