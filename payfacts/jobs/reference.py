"""DuckDB reference SQL for jobs whose result plain SQL can state.

Each ``<query>.sql`` file beside the job modules computes that query's result
over the raw tables registered as views under their own names, written
independently of the Spark plans (JSON decoding in SQL, ``ASOF JOIN`` for state
lookups). Tests compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
