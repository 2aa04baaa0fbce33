"""Reference SQL definitions of the tables and reports, for cross-checking on a second engine.

Each `NAME.sql` file in the package defines one result in DuckDB's dialect. It may select from the
input tables and from any other definition.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def get_definition_sql(name: str) -> str:
    """Return the named definition as a single statement that depends only on the input tables."""
    return prepend_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_dependencies(statement: str) -> str:
    """Prepend the definitions that a statement depends on as CTEs, in dependency order."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _RELATION_PATTERN.findall(sql):
            if name in _SQL_FILES and name not in dependencies:
                dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
