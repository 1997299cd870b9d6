"""DuckDB reference SQL for queries whose result SQL can state.

Each ``<query>.sql`` file sits beside the module that builds the query, under
``plans/``. The SQL reads the input tables as views named after them and is an
independent statement of the result, used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "plans" / "sql"


def load_reference_sql() -> dict[str, str]:
    """{query name: SQL text} for every reference statement."""
    return {path.stem: path.read_text() for path in sorted(SQL_FOLDER.glob("*.sql"))}
