"""DuckDB SQL stating the exact result of queries, one ``<query>.sql`` file each.

Each file runs over the stored tables registered as views under their own
names (``postings``, ``articles``, ``corpus_lines`` ...). Tests run these
statements against the same tables and compare with the Spark results.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

SQL_DIR = Path(__file__).parent


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    """The SQL statement of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_for(names: Iterable[str]) -> dict[str, str]:
    """SQL statements for those of ``names`` that have one."""
    have = set(available())
    return {name: load(name) for name in names if name in have}
