"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

REPORT_TOPICS = ("jobs", "companies", "skills", "salaries", "market", "monitoring")
TOPICS = (
    "loads",
    "feeds",
    "records",
    "rollups",
    "upkeep",
    "storage",
    *REPORT_TOPICS,
    "requests",
    "streams",
    "models",
)


def get_all_queries(topics: Sequence[str] = TOPICS) -> dict[str, Query]:
    """Return all queries that require only ``spark`` and ``data_dir``, by name in topic order."""
    queries = {}
    for topic in topics:
        module = import_module(f"{__package__}.{topic}")
        for name, function in vars(module).items():
            is_defined_in_module = (
                inspect.isfunction(function) and function.__module__ == module.__name__
            )
            if (
                is_defined_in_module
                and not name.startswith("_")
                and _required(function) == ["spark", "data_dir"]
            ):
                queries[name] = function
    return queries


def _required(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
