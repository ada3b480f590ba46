"""Discover named queries: the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "preparation",
    "quality",
    "reports",
    "analytics",
    "models",
    "streaming",
)


def get_named_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and the raw Parquet feed directory."""
    modules = [import_module(f"stockwarden.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
