"""DuckDB reference queries that define each plan's expected output, using the input tables as views.

A query may start with a ``-- uses: a, b`` directive. Each name refers to a shared definition in
``terms/``, which is prepended to the query as a common table expression (CTE).
"""

from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_TERMS_DIR = _PLANS_DIR / "terms"
_USES_DIRECTIVE = "-- uses:"


def _collect_term_definitions(query: str, ctes: dict[str, str]) -> None:
    first_line = query.partition("\n")[0]
    if first_line.startswith(_USES_DIRECTIVE):
        for name in first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
            definition = (_TERMS_DIR / f"{name}.sql").read_text(encoding="utf-8")
            _collect_term_definitions(definition, ctes)
            ctes.setdefault(name, definition)


def complete(query: str) -> str:
    """Return the query with the CTEs it depends on prepended."""
    ctes: dict[str, str] = {}
    _collect_term_definitions(query, ctes)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{definition})" for name, definition in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if ctes else query


def load_sql_queries() -> dict[str, str]:
    """Load all reference queries with their CTEs resolved, keyed by plan name."""
    paths = sorted(
        path for path in _PLANS_DIR.glob("*/*.sql") if path.parent != _TERMS_DIR
    )
    return {path.stem: complete(path.read_text(encoding="utf-8")) for path in paths}
