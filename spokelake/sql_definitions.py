"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package keeps them in its `sql` directory, one file per result. The tests run them as an
independent check of the Spark code. A `${other}` placeholder expands to `other.sql` as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


@cache
def sql_definition(name: str) -> str:
    """Return the SQL that computes `name` from the input tables, with placeholders expanded."""
    template = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{sql_definition(match[1])})", template
    )
