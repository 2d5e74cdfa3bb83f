"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries import (
    catalogue,
    deliveries,
    exports,
    forecasting,
    jobs,
    ledger,
    replenishment,
    supply,
)

QUERY_MODULES = (
    ledger,
    catalogue,
    forecasting,
    replenishment,
    supply,
    exports,
    deliveries,
    jobs,
)


def collect_queries(
    modules: Iterable[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
