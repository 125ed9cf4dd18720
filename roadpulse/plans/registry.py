"""Registry of the built-in queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "feed",
    "catalog",
    "events",
    "index",
    "maps",
    "series",
    "network",
    "live",
    "learning",
    "stages",
)

_PACKAGE = "roadpulse.plans"
_INCLUDE = re.compile(r"\{\{(\w+)((?: \w+=[\w.]+)*)\}\}")


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = [import_module(f"{_PACKAGE}.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def expected_sql(query: Query) -> str | None:
    """Return a query's reference DuckDB SQL, or None if its result cannot be expressed in SQL.

    The SQL reads from views named after the input tables. In the SQL files, ``{{name key=value}}`` includes
    ``shared_sql/name.sql`` with each ``<key>`` placeholder replaced by its value.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return expand_sql(sql_path.read_text()) if sql_path.is_file() else None


def expand_sql(sql: str) -> str:
    """Recursively expand the ``{{...}}`` includes described in :func:`expected_sql`."""

    def render_include(match: re.Match) -> str:
        template = (
            resources.files(_PACKAGE) / "shared_sql" / f"{match[1]}.sql"
        ).read_text()
        for key, value in (argument.split("=") for argument in match[2].split()):
            template = template.replace(f"<{key}>", value)
        return f"(\n{expand_sql(template)})"

    return _INCLUDE.sub(render_include, sql)
