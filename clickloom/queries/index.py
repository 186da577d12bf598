"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom.queries import (
    evaluation,
    ratings,
    recommendations,
    topic,
    training,
    user_state,
    windows,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            topic,
            windows,
            user_state,
            ratings,
            recommendations,
            evaluation,
            training,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
