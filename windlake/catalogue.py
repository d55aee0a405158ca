"""Catalog of the built-in queries and their reference SQL definitions.

Each query that can be expressed in SQL has a file `sql/<function name>.sql` next to its module.
The files use the DuckDB dialect, read the input tables as views and favor clarity over speed. They
document the queries and provide the expected results for the Spark tests.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from windlake.analytics import queries as analytics
from windlake.models import queries as models
from windlake.plans import queries as plans
from windlake.quality import queries as quality
from windlake.reports import queries as reports

Query = Callable[[SparkSession, str], DataFrame]

_SHARED_CTES_PATH = Path(__file__).parent / "sql" / "shared_row_sets.sql"


def get_all_queries() -> dict[str, Query]:
    """Return all queries that run on a directory of input tables, keyed by name."""
    return discover_queries(plans, reports, quality, analytics, models)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the complete SQL statement for a query, or None if it has no SQL file."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs, such as `clean_plants`, to a SELECT to form a complete statement."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"
