"""Reference implementations of the jobs in plain DuckDB SQL, which tests compare results against.

Each statement is stored in the sql folder of its job's package and reads the input tables by name.
A '-- uses: a, b as c' directive includes other statements as CTEs, either under their own names or
under an alias that shadows a table.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all statements, covering both jobs and their shared steps."""
    return set(_SQL_FILES)


def statement(name: str) -> str:
    """Build the SQL for the named statement, with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, name, ctes)
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_ctes(name: str, alias: str, ctes: dict[str, str]) -> None:
    if alias in ctes:
        return
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for entry in directive.split(", "):
            dependency, _, dependency_alias = entry.partition(" as ")
            _collect_ctes(dependency, dependency_alias or dependency, ctes)
    ctes[alias] = sql
