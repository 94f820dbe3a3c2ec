"""Discovery of the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adgauge import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every `queries` module in this package, keyed by name."""
    subpackages = [
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{package}.queries")
        for package in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
