"""Registry of the queries that can be run by name on a data folder."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from txmetrics.batch import queries as batch
from txmetrics.learning import queries as learning
from txmetrics.plans import queries as plans
from txmetrics.serving import queries as serving
from txmetrics.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed by name."""
    return discover_queries(batch, streaming, serving, plans, learning)
