"""DuckDB SQL that states independently what several reports return.

Each ``<name>.sql`` file in ``plans/sql`` is one report written over the star of
``sql/star.sql`` (staging, dimdate, dimcustomer, dimproduct, factsales), which is itself
built from the landed ``order_lines`` table. The tests run these statements in DuckDB and
compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "star")


def reference_sql(name: str) -> str:
    """One DuckDB statement: the star CTEs followed by the named report."""
    body = _read(name).strip().rstrip(";")
    return f"WITH {_read('star').strip()}\nSELECT * FROM (\n{body}\n) AS report"
