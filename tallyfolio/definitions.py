"""Reference SQL definitions of the queries.

Each package's ``sql`` directory contains DuckDB equivalents of its queries. The jobs never run them:
they are an independent implementation of the rules that the tests compare job output against.
"""

from pathlib import Path
import re

_PACKAGE = Path(__file__).parent


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition."""
    return any(_PACKAGE.glob(f"*/sql/{name}.sql"))


def load_sql_definition(name: str) -> str:
    """Load a query's SQL, recursively expanding each ``${other}`` reference into a subquery."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
