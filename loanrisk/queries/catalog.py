"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanrisk.queries import (
    applications,
    changes,
    ingest,
    model,
    monitoring,
    portfolio,
    scores,
    storage,
    streams,
    warehouse,
)

_QUERY_MODULES = (
    ingest,
    storage,
    warehouse,
    portfolio,
    changes,
    scores,
    model,
    applications,
    monitoring,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
