"""Retail operators: reports, integrity checks, deletes, the stock guard,
sale processing, stock adjustments and shift auditing."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what the query ``name`` returns, over the raw
    tables registered as views under their own names."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
