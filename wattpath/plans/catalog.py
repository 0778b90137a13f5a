"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattpath.plans import (
    beliefs,
    layouts,
    learning,
    live,
    network,
    observations,
    routes,
    trips,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            network,
            layouts,
            routes,
            trips,
            beliefs,
            observations,
            learning,
            live,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
