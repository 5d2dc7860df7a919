"""Registry for looking up queries by name.

A query is a public function taking ``(spark, source)`` in a package's ``queries`` module. If it can be expressed in
plain SQL, the package's ``sql`` directory has a DuckDB statement of the same name, and tests check that they match.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.tables import Source

Query = Callable[[SparkSession, Source], DataFrame]

PACKAGES = ("kpis", "plans", "quality", "analytics", "models", "streaming")


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = (import_module(f"fleetledger.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, if any. The SQL expects views named after the tables."""
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
