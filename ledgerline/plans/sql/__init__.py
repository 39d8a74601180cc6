"""Reference SQL for the commerce queries, for checking them in DuckDB.

Each ``<query>.sql`` file holds the query's own common table expressions and
final SELECT over the shared definitions in ``commerce_tables.sql``, which
read the four feed tables as views named ``order_feed``, ``order_line_feed``,
``customer_feed`` and ``return_feed``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = "commerce_tables"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _SHARED)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    shared = (_HERE / f"{_SHARED}.sql").read_text()
    shared = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
    body = (_HERE / f"{name}.sql").read_text().strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return "WITH " + shared.strip() + joiner + body
