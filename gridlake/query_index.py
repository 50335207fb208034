"""Discover archive queries and index them by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "streaming",
    "models",
    "reports",
    "analytics",
    "quality",
    "sources",
)


def discover_queries(
    *packages: str,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in each package's `queries` module. Defaults to all packages."""
    modules = [
        import_module(f"gridlake.{package}.queries") for package in packages or PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
