"""Job discovery. Each ``run_*`` function is registered under its name without the prefix."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PREFIX = "run_"
JOB_PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "warehouse",
    "reports",
    "analytics",
    "models",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name, in package order. Each takes a SparkSession, paths and options."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"starmart.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name.removeprefix(JOB_PREFIX): function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(JOB_PREFIX) and function.__module__ == module.__name__
    }
