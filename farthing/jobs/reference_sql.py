"""Reference SQL of the jobs, for comparing a job's result with an independent engine.

Each ``<job>.sql`` file beside the jobs states in plain SQL (DuckDB dialect,
over views named like the source tables) what the job of that name returns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The SQL of the job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";").strip()


def available() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
