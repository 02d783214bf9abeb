"""Reference SQL definitions (DuckDB dialect) of each job's output over the stored tables.

The files in ``sql/`` favor clarity over performance, and the tests compare each job with its
definition. A file declares its dependencies in ``-- uses:`` lines, where ``other AS table``
substitutes a definition for a stored table in all subsequent queries.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_DIRECTIVE = "-- uses:"


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _collect_dependencies(name: str, alias: str, ctes: dict[str, str]) -> None:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for line in sql.splitlines():
        for dependency in (
            line.removeprefix(_USES_DIRECTIVE).split(",")
            if line.startswith(_USES_DIRECTIVE)
            else ()
        ):
            _collect_dependencies(dependency.split()[0], dependency.split()[-1], ctes)
    ctes.setdefault(alias, sql)


def load_definition(name: str, *, alone: bool = False) -> str:
    """Return the query for ``name``, including its dependencies as CTEs unless ``alone`` is set."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, name, ctes)
    query = ctes.pop(name)
    if alone or not ctes:
        return query
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"
