"""Reference DuckDB SQL queries that the tests use to verify each job's output.

The queries live in the ``sql`` directories next to the jobs and favour obvious correctness over
performance. A ``{{name}}`` placeholder is expanded to the named query as a subquery.
"""

import re
from importlib.resources import files

_SQL_FOLDERS = [
    files("epochlab") / package / "sql" for package in ("plans", "streaming")
]


def has_sql_definition(name: str) -> bool:
    return any((folder / f"{name}.sql").is_file() for folder in _SQL_FOLDERS)


def load_sql_definition(name: str) -> str:
    """Return the fully expanded SQL for ``name``, which reads views named after the study tables."""
    for folder in _SQL_FOLDERS:
        sql_file = folder / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_sql_definition(match[1])})",
                sql,
            )
    raise LookupError(f"No SQL defines {name}")
