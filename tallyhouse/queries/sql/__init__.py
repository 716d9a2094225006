"""Independent DuckDB SQL reference implementations of the queries, over views named after the input tables.

`<query>.sql` holds a query's statement, and `parts/` holds shared fragments. In both, the placeholder `$name` expands
to the named statement as a subquery. An enclosing `WITH` clause sets its input.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def has_sql_statement(query_name: str) -> bool:
    """Return whether the query has a reference SQL statement."""
    return (_SQL_FOLDER / f"{query_name}.sql").is_file()


def statement(name: str) -> str:
    """Load the SQL for a query or shared fragment, recursively expanding `$name` placeholders."""
    folder = _SQL_FOLDER if has_sql_statement(name) else _SQL_FOLDER / "parts"
    lines = (folder / f"{name}.sql").read_text(encoding="utf-8").splitlines()
    template = "\n".join(line for line in lines if not line.startswith("--"))
    return re.sub(r"\$(\w+)", lambda match: f"({statement(match[1])})", template)
