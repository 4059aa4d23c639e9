"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each package keeps them in its ``sql`` directory. They are not tuned for scale, which makes them
short enough to read as a specification and independent enough to test the Spark jobs against. A
first line of the form ``-- uses: a, b`` makes ``a.sql`` and ``b.sql`` available as CTEs.
"""

from __future__ import annotations

from graphlib import TopologicalSorter
from pathlib import Path

_USES_PREFIX = "-- uses:"


def load_statements(*extra_roots: Path) -> dict[str, str]:
    """Load self-contained SQL statements, keyed by name, from the library and ``extra_roots``."""
    roots = (Path(__file__).parent, *extra_roots)
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for root in roots
        for path in root.glob("*/sql/*.sql")
    }
    return {name: _inline_dependencies(name, sql_by_name) for name in sql_by_name}


def _parse_dependencies(sql: str) -> list[str]:
    first_line = sql.partition("\n")[0]
    if not first_line.startswith(_USES_PREFIX):
        return []
    return [name.strip() for name in first_line.removeprefix(_USES_PREFIX).split(",")]


def _inline_dependencies(name: str, sql_by_name: dict[str, str]) -> str:
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _parse_dependencies(sql_by_name[current])
        pending.extend(dep for dep in dependencies[current] if dep not in dependencies)
    ctes = (
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
