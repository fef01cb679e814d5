"""DuckDB statements that state, independently of Spark, what some jobs return.

Each ``<name>.sql`` file beside this module is a plain SQL query over the source
tables registered as views under their own names.  The test-suite runs them and
compares their rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
