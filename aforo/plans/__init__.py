"""Named queries: each takes ``(spark, data_dir)``, runs one job on the input tables and returns its result.

``data_dir`` holds the tables of :mod:`aforo.sources.tables` as ``<name>.parquet``. Jobs write their output to
a new directory in the shared scratch space; call them directly, or through the CLI, to set the output path.
Each ``*_SQL`` constant is a DuckDB reference implementation of the query below it, for independent validation.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
