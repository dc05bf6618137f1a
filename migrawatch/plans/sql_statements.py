"""Plain SQL statements of some jobs, used to cross-check them on DuckDB.

Each ``sql/<job>.sql`` file states what the job of the same name returns,
over views named after the fleet tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {n: load(n) for n in names()}
