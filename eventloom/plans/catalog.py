"""Look up predefined queries by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from eventloom.plans import (
    diagnostics,
    experiments,
    learning,
    models,
    monitoring,
    quality,
    streams,
    warehouse,
)

TOPICS = (
    warehouse,
    models,
    experiments,
    monitoring,
    quality,
    diagnostics,
    streams,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
