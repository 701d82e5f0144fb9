"""Reference DuckDB SQL that defines the expected result of each query, for use in tests.

A query's reference SQL is in `sql/<query>.sql` next to its module. It reads the input tables by
name, and each `$name` placeholder expands to the subquery in this folder's `name.sql`. The SQL
favours simplicity over speed, so that it stays independent of the Spark implementation.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def load_expected_sql(query: Callable) -> str | None:
    """Load the reference SQL for a query function, or return None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_sql_includes(path) if path.exists() else None


def load_shared_sql(name: str) -> str:
    return _expand_sql_includes(Path(__file__).with_name(f"{name}.sql"))


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_shared_sql(match[1])})", sql)
