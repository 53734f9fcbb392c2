"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyweir.queries import (
    categories,
    conversion,
    documents,
    imports,
    insights,
    ledger,
    models,
    reconciliation,
    statements,
    streams,
)

QUERY_MODULES = (
    conversion,
    statements,
    imports,
    reconciliation,
    documents,
    ledger,
    categories,
    insights,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public ``(spark, sf_dir)`` functions, keyed by name and ordered by module."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
