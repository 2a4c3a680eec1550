"""Registry of the named queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from heritor.plans import (
    audits,
    conversion,
    heritability,
    ingestion,
    munging,
    partitioning,
    quality,
    regression_inputs,
    streams,
)

QUERY_MODULES = (
    ingestion,
    audits,
    conversion,
    munging,
    quality,
    regression_inputs,
    heritability,
    partitioning,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
