"""Reference SQL queries stored alongside the jobs.

Each query defines a job's result in straightforward DuckDB SQL, over views named after the
archive's tables. They serve as exact specifications, and the tests compare job output against them.
A ``-- uses: a, b`` line declares a query's dependencies on other queries.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def render_sql(name: str, *extra_dirs: Path) -> str:
    """Render ``<name>.sql`` as a self-contained query, with its dependencies as CTEs."""
    files = {
        path.stem: path
        for directory in (_PACKAGE_DIR, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    statements: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        sql = files[query_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                load_with_dependencies(dependency)
        statements.setdefault(query_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
