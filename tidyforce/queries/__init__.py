"""Predefined queries over a directory of Parquet tables.

Each takes a SparkSession and the directory, and returns a DataFrame. Queries that write tables
publish them under ``output``, defaulting to a new directory under ``spark.checkpoint.dir``. Each
module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, used as the test reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "feeds",
    "quality",
    "cleaning",
    "reports",
    "enrichment",
    "staff",
    "payroll",
    "staff_changes",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
