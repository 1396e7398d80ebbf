"""Catalog of built-in queries."""

from collections.abc import Callable
import inspect

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.learning import queries as learning_queries
from tallyfolio.linkage import queries as linkage_queries
from tallyfolio.plans import queries as plan_queries
from tallyfolio.profiling import queries as profiling_queries
from tallyfolio.quality import queries as quality_queries
from tallyfolio.reports import queries as report_queries
from tallyfolio.streaming import queries as streaming_queries

_QUERY_MODULES = (
    plan_queries,
    quality_queries,
    report_queries,
    linkage_queries,
    profiling_queries,
    streaming_queries,
    learning_queries,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each registered ``queries`` module, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
