"""Catalog of named queries. Each takes a SparkSession and a data folder and returns a DataFrame.

Each package defines its queries in a `queries` module. Queries that can be expressed in SQL have
a DuckDB equivalent in the package's `sql/<name>.sql`, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans.ingestion",
    "plans.warehouse",
    "plans.corrections",
    "plans.transactions",
    "plans.fraud",
    "plans.macro",
    "plans.complaints",
    "plans.accounts",
    "plans.network",
    "plans.models",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"tillstone.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent SQL, or None if it has no SQL file."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
