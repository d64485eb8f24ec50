"""Reference implementations of the jobs in DuckDB SQL, for validating results on small inputs.

Each statement is a ``.sql`` file next to its job. A header line such as ``-- uses: air_clean``
declares the other statements it reads as tables. Input tables must be registered as views.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    header = re.match(r"-- uses: (.*)", _read_sql(name))
    direct_deps = header[1].split(", ") if header else []
    return [
        *(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_dependencies(direct_dep)
        ),
        name,
    ]


def names() -> set[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return set(_find_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
