"""Reference DuckDB SQL for the queries, written independently of the Spark code.

Each statement is stored in the ``sql`` directory of its query's package. It may read the input tables and any
statements it declares as dependencies in a ``-- uses: first, second`` line. Tests compare the DuckDB and Spark results.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PREFIX = "-- uses:"


def equivalent_sql(name: str) -> str:
    """Return the named SQL statement with all its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def has_equivalent_sql(name: str) -> bool:
    return name in _SQL_FILES


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(","):
                _collect_dependencies(dependency.strip(), ctes)
    ctes.setdefault(name, sql)
