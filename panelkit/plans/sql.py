"""Reference SQL for the queries whose results SQL can state, read from the ``.sql`` files beside this module.

Each file is named for the query it states and runs on DuckDB over the
source tables registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("reference_sql")


def all_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file present."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
