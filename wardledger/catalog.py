"""Discover the built-in queries and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardledger import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each ``plans`` subpackage's ``queries`` module, keyed by name."""
    packages = (
        info.name
        for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if info.ispkg
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{package}.queries") for package in packages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
