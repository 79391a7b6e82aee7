"""Load the DuckDB reference queries that define each job's expected result independently of Spark.

Each ``.sql`` file lives next to its job's code. A ``{{name}}`` placeholder includes ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_check_sql(name: str) -> str:
    """Return the named SQL statement or fragment with its includes expanded."""
    return expand_includes(sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_check_sql(match[1]), sql)
