"""Reference SQL for the queries whose result SQL can state, written the naive way.

Each ``sql/<name>.sql`` file computes what the query of that name returns, over tables
registered as views under their own names (``trip_records``, ``zone_rects``, ...). They
use plain cross joins and predicates, independent of the tiled and scattered plans the
library runs, and are meant for an embedded engine such as DuckDB in tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_oracles() -> dict[str, str]:
    return {n: oracle_sql(n) for n in oracle_names()}
