"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokewise.queries import (
    drift,
    exploration,
    preparation,
    quality,
    registry,
    scoring,
    service,
    streaming,
    training,
)

_QUERY_MODULES = [
    preparation,
    quality,
    exploration,
    drift,
    training,
    registry,
    scoring,
    service,
    streaming,
]


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
