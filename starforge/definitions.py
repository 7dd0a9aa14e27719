"""Load the reference SQL definitions (DuckDB dialect) stored alongside the jobs.

A definition specifies a job's expected output independently of its implementation, using views named
after its input tables. A `-- uses: a, b` line includes the definitions `a` and `b` as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load `<name>.sql` as a self-contained statement, inlining its dependencies as CTEs."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{load_sql_definition(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
