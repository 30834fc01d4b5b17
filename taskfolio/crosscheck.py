"""Reference SQL for cross-checking the built-in queries against DuckDB.

Each statement is stored in the ``sql`` directory of its query's package and expects the tables to
be registered as views of the same name. ``$name`` expands to the statement in ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_duckdb_sql(name: str) -> bool:
    """Return whether reference SQL exists for the query ``name``."""
    return name in _SQL_FILES


def get_duckdb_sql(name: str) -> str:
    """Return the SQL for the query ``name`` with references recursively inlined as subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{get_duckdb_sql(match[1])})", sql)
