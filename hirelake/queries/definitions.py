"""Reference SQL implementations of the queries, in DuckDB's dialect, used to verify results.

They specify what a query returns and are not optimized for scale. ``sql/<query>.sql`` defines a
query and ``sql/parts`` contains reusable fragments. ``{{name}}`` includes either kind of file, and
``{{name: x}}`` also substitutes its ``$x`` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_INNERMOST_INCLUDE = re.compile(r"\{\{(\w+)(?::\s+((?:(?!\{\{).)*?))?\}\}", re.DOTALL)


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def render_sql(name: str) -> str:
    """Expand a SQL template into one self-contained statement over views named after the tables."""
    sql = next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8").strip()
    while include := _INNERMOST_INCLUDE.search(sql):
        fragment = render_sql(include[1]).replace("$x", include[2] or "$x")
        sql = f"{sql[: include.start()]}({fragment}){sql[include.end() :]}"
    return sql
