"""Reference SQL shipped beside the jobs, for checking them on DuckDB.

Each ``sql/<name>.sql`` states in plain SQL what one job returns, over views
named like the landed tables.  Only jobs whose result SQL can state exactly
have one.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL of the job computing ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()
