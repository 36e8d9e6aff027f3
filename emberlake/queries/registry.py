"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emberlake.queries import (
    calendar,
    incidents,
    inputs,
    loads,
    marts,
    quality,
    runs,
    streams,
)

QUERY_MODULES = (loads, inputs, calendar, marts, quality, runs, incidents, streams)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
