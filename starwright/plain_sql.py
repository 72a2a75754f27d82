"""Reference implementations of the jobs in plain SQL for DuckDB.

The queries favour clarity over performance. They document the jobs and provide the expected results for the tests.
A job's query is `sql/<job>.sql` next to its module. It reads the exports as views of the same name and can use the
common CTEs in `cleaned_exports.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_COMMON_CTES_PATH = Path(__file__).parent / "movies" / "cleaned_exports.sql"


def plain_sql(job: Callable) -> str | None:
    """Return the job's self-contained reference query, or None if its result is approximate or nondeterministic."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return (
        with_common_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_common_ctes(query: str) -> str:
    return f"{_COMMON_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
