"""Discovery of query entry points that take `(spark, data_dir)`."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "spokemart.plans.refresh",
    "spokemart.plans.ingest",
    "spokemart.plans.mart",
    "spokemart.plans.quality",
    "spokemart.plans.dashboard",
    "spokemart.plans.history",
    "spokemart.plans.usage",
    "spokemart.plans.geo",
    "spokemart.plans.companies",
    "spokemart.plans.models",
    "spokemart.streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take `data_dir` in each `queries` module, keyed by name."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_api = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_api and "data_dir" in inspect.signature(function).parameters:
                queries[name] = function
    return queries
