"""Expected query results, defined independently as DuckDB SQL in the ``sql`` directory.

The statements reference the input tables by name. They favor obvious correctness over speed,
and the tests compare the Spark queries against them. ``{{name}}`` includes another query's
statement or one from ``sql/shared``, so common steps are defined only once.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_sql(name: str) -> bool:
    """Return whether reference SQL exists. Approximate and ML queries have no exact answer."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def sql(name: str) -> str:
    """Return the named SQL statement with its includes expanded recursively."""
    sql_dir = _SQL_DIR if has_sql(name) else _SQL_DIR / "shared"
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{sql(match[1])})", template)
