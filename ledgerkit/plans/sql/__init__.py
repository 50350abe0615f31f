"""Reference SQL (DuckDB dialect) stating what some jobs return, over the
detail tables registered as views under their own names. Tests compare the
Spark jobs with these statements on small data."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The reference statement ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


# Statements that others embed as subqueries, by placeholder.
_PARTS = {
          "__LEGS__": "posting_legs_with_currency", "__VALID_MONTH__": "accounts_valid_during_month",
          "__SNAPSHOT__": "account_snapshot_on_date"}


def expand(name: str) -> str:
    """The statement ``name`` with every embedded statement substituted."""
    sql = load(name)
    for _ in range(len(_PARTS) + 1):
        for marker, part in _PARTS.items():
            if marker in sql:
                sql = sql.replace(marker, load(part))
    return sql
