"""Reference SQL for validating query results against DuckDB.

The statements read the input tables as views and favour clarity over speed. A ``${name}``
placeholder expands to the query in ``name.sql``. Label lists are duplicated on purpose: lists
generated from ``wardcast.codes`` would inherit its errors.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def list_sql_names() -> list[str]:
    """Return the names of all SQL statements, including those used only as subqueries."""
    return list(_SQL_FILES)


def load_duckdb_sql(name: str) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    """Recursively replace each ``${name}`` placeholder with its subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_duckdb_sql(match[1])})", statement
    )
