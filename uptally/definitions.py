"""Reference SQL definitions for validating preset results on small datasets with DuckDB.

The definitions are the `sql/*.sql` files in each subpackage and favor readability over
performance. A file can reference another by name. Definitions that depend on the report period
select from `periods`, which defaults to the pay months unless a `-- periods: <name>` directive
specifies another file.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_PERIODS_PATTERN = re.compile(r"^-- periods: (\w+)$", re.MULTILINE)


def load_definition(name: str) -> str:
    """Return the named definition as a single SQL statement over the input table views."""
    return compose_query(_files()[name])


def has_definition(name: str) -> bool:
    return name in _files()


def compose_query(query: str, periods: str | None = None) -> str:
    """Prepend the definitions a query depends on as CTEs, optionally overriding `periods`."""
    directive = _PERIODS_PATTERN.search(query)
    queries = {
        **_files(),
        "periods": periods or f"FROM {directive[1] if directive else 'pay_months'}",
    }
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in queries and name not in ctes:
                resolve_dependencies(queries[name])
                ctes[name] = queries[name]

    resolve_dependencies(query)
    ctes["result"] = query
    cte_clauses = [f"{name} AS (\n{sql.strip()}\n)" for name, sql in ctes.items()]
    return "WITH " + ",\n".join(cte_clauses) + "\nSELECT * FROM result"


@cache
def _files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
