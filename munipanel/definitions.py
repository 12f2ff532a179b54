"""Reference SQL definitions of the job outputs.

Most jobs have an adjacent `.sql` file that computes the same result from the raw tables in DuckDB SQL.
The tests compare the two. A file declares its dependencies on other definitions in a line such as
`-- uses: silver_exams, gold_panel`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition as a single query over the raw tables."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(statement: str) -> str:
    """Prepend the dependencies of `statement` as common table expressions (CTEs)."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(statement, dependencies)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _collect_dependencies(statement: str, dependencies: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            if name not in dependencies:
                sql = _SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(sql, dependencies)
                dependencies[name] = sql
