"""Catalog of named queries that run against a directory of stored tables."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = ("skytally.jobs", "skytally.streaming", "skytally.plans", "skytally.models")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job and report functions that take `spark` and `data_dir`, by name."""
    modules = (
        import_module(f"{package}.{module.name}")
        for package in _PACKAGES
        for module in pkgutil.iter_modules(import_module(package).__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
