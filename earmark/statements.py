"""Reference SQL statements for validating query results on DuckDB.

Each statement is a ``.sql`` file next to the query's code. It references the source tables by name, along
with any other statements declared as dependencies in a ``-- uses:`` line. The statements are written for
clarity and correctness rather than scalability.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained DuckDB query over the source tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order, followed by its own name."""
    deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            [*(cte for dep in deps for cte in _resolve_dependencies(dep)), name]
        )
    )
