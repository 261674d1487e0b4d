"""Reference SQL queries for cross-checking job results with DuckDB.

Each job's query is stored in ``sql/<job name>.sql`` next to its module. It expects a view for each
table in the data folder, and may use the relations defined in ``operators/sql/replayed_logs.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def equivalent_sql(job: Callable) -> str | None:
    """Return the DuckDB query equivalent to ``job``, or None if SQL cannot express its result."""
    query_path = files(job.__module__) / "sql" / f"{job.__name__}.sql"
    if not query_path.is_file():
        return None
    relations_path = files("bookend.operators") / "sql" / "replayed_logs.sql"
    return f"{relations_path.read_text('utf-8')}SELECT * FROM (\n{query_path.read_text('utf-8')})"
