"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyloom.queries import (
    categories,
    estimates,
    extensions,
    mixed,
    phrases,
    puts,
    replicas,
    streams,
    tables,
    traffic,
    words,
)
from keyloom.registry import Registry

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    categories,
    estimates,
    extensions,
    mixed,
    phrases,
    puts,
    replicas,
    streams,
    tables,
    traffic,
    words,
)


def build_query_registry() -> Registry[Query]:
    """Register every function defined in ``QUERY_MODULES`` whose first two parameters are ``spark`` and ``folder``."""
    registry: Registry[Query] = Registry("query")
    for module in QUERY_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            defined_in_module = function.__module__ == module.__name__
            if defined_in_module and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "folder"]:
                registry.register(name, function)
    return registry


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
