"""Registry for looking up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from placevault.plans import (
    availability,
    deliveries,
    disclosure,
    imputation,
    keys,
    profiling,
    protection,
    publishing,
    quality,
    reshaping,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    publishing,
    deliveries,
    reshaping,
    quality,
    profiling,
    imputation,
    protection,
    keys,
    disclosure,
    availability,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, folder)`` functions defined in the query modules, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(function) is module and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
