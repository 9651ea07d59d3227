"""DuckDB reference queries that the tests use to validate the Spark results.

They favor obvious correctness over scalability. Each lives in the `sql` directory next to its query's module.
This directory contains the shared subqueries; a `-- uses: a, b` directive includes them as CTEs.
"""

import re
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent


def statement_files() -> dict[str, Path]:
    """Map query names to their reference SQL files, for queries that have one."""
    return {
        path.stem: path
        for path in sorted(_SHARED_SQL_DIR.parent.glob("*/**/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load a query's complete reference SQL, which expects views named after the input tables."""
    return with_shared_subqueries(statement_files()[name].read_text(encoding="utf-8"))


def with_shared_subqueries(sql: str) -> str:
    """Return `sql` with the shared subqueries it uses prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _parse_subqueries(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _parse_subqueries(sql: str) -> dict[str, str]:
    subqueries = {}
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            body = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            subqueries |= _parse_subqueries(body) | {name: body}
    return subqueries
