"""Predefined queries. Each takes a SparkSession and the directory of the source tables, and returns a DataFrame.

Queries that persist data write to a new directory under `spark.checkpoint.dir`; to choose the output path, call the
underlying job directly. The `_SQL` constant next to a query is its DuckDB equivalent, and the tests compare the two.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's queries by name: the public functions whose first parameters are `spark` and `data_dir`."""
    modules = (
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
