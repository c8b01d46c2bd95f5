"""Reference DuckDB SQL for each exact query, written against views named after the input tables.

The SQL uses textbook formulas and plain window functions instead of the library's distributed
algorithms, so tests can compare the two. ``@name`` expands to the contents of ``name.sql``, in this
directory or in ``parts``. ``@name(column)`` also substitutes the column for ``$1``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_query_names() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query_sql(name: str, argument: str = "") -> str:
    """Load the named query and expand its macros into a self-contained SELECT statement."""
    [path] = _SQL_DIR.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8").replace("$1", argument)
    return re.sub(
        r"@(\w+)(?:\((\w+)\))?", lambda match: load_query_sql(*match.groups("")), sql
    )
