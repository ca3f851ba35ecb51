"""Query discovery and lookup by name.

A query is a function that takes a session and a data directory and returns a DataFrame. Each
package defines its queries in a `queries` module, which has no other public definitions.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = "sources ingestion marts quality activity geo models plans streaming"


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    queries = {}
    for package in _PACKAGES.split():
        module = importlib.import_module(f"spokelake.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
