"""Registry of the built-in queries and their reference SQL implementations.

Each subpackage in ``AREAS`` has a ``queries`` module whose functions take a session and a data folder.
If a query can be expressed in SQL, the subpackage's ``sql`` folder has a DuckDB SQL file of the same name.
These files favor obvious correctness over speed, and the tests compare each query against its file.
A ``-- uses: a, b`` line declares dependencies on other files, which become available as CTEs.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "jobs",
    "operators",
    "sources",
    "audits",
    "corrections",
    "maintenance",
    "analytics",
    "streaming",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = [import_module(f"rollkeeper.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the ``sql_statement`` of each query that has a SQL file, keyed by query name."""
    return {
        name: sql_statement(name) for name in all_queries() if name in _load_sql_files()
    }


def sql_statement(name: str) -> str:
    """Build a complete statement over a data folder's tables from the named SQL file and its dependencies."""
    sql_by_name = _load_sql_files()

    def resolve_dependencies(query_name: str) -> list[str]:
        declared_deps = " ".join(
            re.findall(r"^-- uses: (.+)$", sql_by_name[query_name], re.MULTILINE)
        )
        return [
            cte
            for dep in re.findall(r"\w+", declared_deps)
            for cte in resolve_dependencies(dep)
        ] + [query_name]

    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in dict.fromkeys(resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for area in AREAS
        for file in (files("rollkeeper") / area / "sql").iterdir()
    }
