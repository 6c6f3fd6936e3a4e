"""Reference SQL for DuckDB, one ``.sql`` file per job in ``plans/sql``.

Each file states what its job returns, over the tables registered as views
under their own names; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file present."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
