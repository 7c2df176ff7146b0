"""Catalog of named jobs, lookups and reports over a directory of the ad network's Parquet tables.

A query is a function that takes ``(spark, data_dir)`` and returns a DataFrame; all other parameters
have defaults. Queries write any output under ``output_dir``, which defaults to a new directory
inside ``spark.checkpoint.dir``, and never modify their input tables.

If a query can be expressed in SQL, a ``<NAME>_SQL`` constant in the same module provides a simple
reference implementation in DuckDB's dialect. Tests compare each query against its reference SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_names = (
        info.name for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return discover_queries(*map(importlib.import_module, module_names))


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
