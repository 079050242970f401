"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

``sql/<query>.sql`` favors clarity over scalability, which makes it an independent check of the
Spark code. The statements build on the shared CTEs in ``sql/shared``.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__package__) / "sql"


def load_statements() -> dict[str, str]:
    """Load a self-contained SQL statement for each query that has one, keyed by query name."""
    return {
        name: prepend_shared_ctes(sql)
        for name, sql in _read_sql_files(_SQL_DIR).items()
    }


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    shared_ctes = _read_sql_files(_SQL_DIR / "shared")
    ctes = [
        f"{name} AS (\n{shared_ctes[name]})"
        for name in _resolve_cte_dependencies(sql, shared_ctes)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    sql_files = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".sql")), key=str
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def _resolve_cte_dependencies(sql: str, shared_ctes: dict[str, str]) -> list[str]:
    """Return a statement's direct and transitive shared CTE dependencies in topological order."""
    dependencies = []
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name in shared_ctes:
            dependencies += [
                *_resolve_cte_dependencies(shared_ctes[name], shared_ctes),
                name,
            ]
    return list(dict.fromkeys(dependencies))
