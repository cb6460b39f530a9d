"""Registry of the built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "plans",
    "generation",
    "sources",
    "audits",
    "refresh",
    "streaming",
    "insights",
    "workflows",
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in each subpackage's `jobs` module, keyed by name."""
    modules = (import_module(f"{__package__}.{name}.jobs") for name in JOB_PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
