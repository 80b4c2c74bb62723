"""Load the equivalent DuckDB queries used to validate job results."""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_EXPRESSIONS = ("operators/records.sql", "operators/readings.sql")


def load_equivalent_sql(job: Callable) -> str | None:
    """Return the job's equivalent SQL query over the input tables, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    package_dir = Path(__file__).parent
    shared_ctes = ",\n".join(
        (package_dir / name).read_text("utf-8") for name in _SHARED_EXPRESSIONS
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{sql_path.read_text('utf-8')})"
