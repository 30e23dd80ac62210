"""Reference implementations of the queries in DuckDB SQL, written for brevity rather than scale.

``sql/<query>.sql`` reads the input tables by name. A ``-- uses: a, b`` directive lists the files in ``sql/shared``
to include as CTEs, which may have dependencies of their own. ``a as t`` aliases a CTE so that it shadows table ``t``.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def list_query_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def source(name: str) -> str:
    """Read a query's raw SQL, without its shared CTEs."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def load_statement(name: str) -> str:
    """Load a query as a self-contained SQL statement, including its shared CTEs."""
    return prepend_shared_ctes(source(name))


def prepend_shared_ctes(sql: str) -> str:
    """Prepend a ``WITH`` clause defining the shared CTEs that the statement depends on, if any."""
    cte_sql = ",\n".join(
        f"{name} AS (\n{cte_body})" for name, cte_body in _resolve_ctes(sql).items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql}\n)" if cte_sql else sql


def _resolve_ctes(sql: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                name, _, alias = dependency.strip().partition(" as ")
                cte_body = (_SQL_DIR / "shared" / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
                ctes |= {**_resolve_ctes(cte_body), alias or name: cte_body}
    return ctes
