"""Reference queries in DuckDB SQL, used to test the results of the Spark jobs.

Each query is stored in the ``sql`` directory next to its job. A header line such as
``-- uses: wide_streams`` declares dependencies on other queries, which it reads as CTEs.
"""

from __future__ import annotations

from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def names() -> set[str]:
    return set(_load_sql_files())


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    header = _load_sql_files()[name].partition("\n")[0]
    deps = (
        header.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
        if header.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return {name: deps} | {
        key: value for dep in deps for key, value in _resolve_dependencies(dep).items()
    }


def sql(name: str) -> str:
    """Return the named query with its dependencies inlined as CTEs, so it reads only source tables."""
    cte_names = TopologicalSorter(_resolve_dependencies(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
