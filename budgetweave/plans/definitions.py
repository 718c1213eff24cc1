"""Reference SQL definitions of job outputs, written for DuckDB.

Each is stored in a ``.sql`` file next to its job. They favour clarity over scalability and share no
code with the jobs, so the tests use them as an independent check. A ``-- uses: a, b`` line declares
dependencies on other definitions, which become available as CTEs of the same name.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _files()


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = _files()[name].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, sql)
