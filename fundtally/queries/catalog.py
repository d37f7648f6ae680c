"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundtally.queries import (
    breaks,
    dependencies,
    estimates,
    holdings,
    loading,
    maintenance,
    performance,
    prices,
    quality,
    reconciliation,
    streams,
)

_MODULES = [
    loading,
    maintenance,
    prices,
    reconciliation,
    breaks,
    performance,
    holdings,
    quality,
    dependencies,
    streams,
    estimates,
]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
