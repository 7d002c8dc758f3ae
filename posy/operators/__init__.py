"""DataFrame operators; each module groups one family of jobs.

Reference SQL (DuckDB dialect, over views named after the tables) that
states what a query returns lives beside the operators as ``<query>.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
