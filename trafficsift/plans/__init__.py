"""Predefined warehouse queries.

Each public function in the modules listed in :data:`TOPICS` takes a SparkSession and a warehouse
source (a directory or a :class:`~trafficsift.Warehouse`) and returns a DataFrame. Queries that
write data accept an ``output`` directory, which defaults to scratch space. Each module has a
companion ``<topic>_sql`` module of DuckDB reference SQL, which the tests use to validate exact
results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "inventory",
    "classification",
    "rule_tuning",
    "discovery",
    "registry",
    "sessions",
    "traffic",
    "anomalies",
    "models",
    "streams",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries keyed by name, in topic order."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
