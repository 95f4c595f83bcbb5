"""DuckDB SQL that states what a report returns, kept beside the reports.

Each ``sql/<report>.sql`` file is an independent statement of a report's
result over the same tables registered as views under their own names; the
test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
