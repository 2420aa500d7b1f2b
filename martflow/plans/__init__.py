"""Entry points that run each job and report against a directory of input tables.

A plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Inputs are never modified:
a plan that writes tables takes a ``warehouse``, which sets their directory and partition grain. The
default is a new warehouse in the shared checkpoint directory, partitioned by day.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB queries for the tests.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    "ingest",
    "pages",
    "service",
    "feeds",
    "staging",
    "daily",
    "cross_source",
    "quality",
    "run_logs",
    "streams",
    "forecasts",
)


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
