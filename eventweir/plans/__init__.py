"""Predefined jobs that run against a data directory.

A plan takes a SparkSession and ``sf_dir``, the source directory described in ``sources.tables``,
and returns a DataFrame. Plans treat that directory as read-only and write their output to a new
scratch directory, so they can be run on production data without modifying it.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingestion",
    "recovery",
    "loads",
    "live",
    "quality",
    "analytics",
    "operations",
)


def get_plan_catalog() -> dict[str, Plan]:
    """Return all plans (the public functions of the topic modules), keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
