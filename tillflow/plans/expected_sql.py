"""Reference DuckDB SQL for each query, written independently of the Spark code so that tests can compare results.

Each file in ``sql/`` defines one relation, and may select from the input tables and from other files by name.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """Return a self-contained SQL statement that computes the named relation from the input tables."""
    return with_relations(f"SELECT * FROM {name}")


def with_relations(statement: str) -> str:
    """Prepend a CTE for each relation that a SELECT statement depends on."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            sql_path = SQL_FOLDER / f"{name}.sql"
            if name not in ctes and sql_path.exists():
                body = sql_path.read_text(encoding="utf-8").strip()
                collect_ctes(body)
                ctes[name] = body

    collect_ctes(statement)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
        + f"\n{statement}"
    )
