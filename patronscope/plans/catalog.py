"""Registry of named queries, used to list them and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patronscope.plans import (
    encoding,
    estimates,
    features,
    histories,
    jobs,
    loading,
    modelling,
    quality,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    jobs,
    features,
    histories,
    encoding,
    loading,
    quality,
    estimates,
    modelling,
    streams,
    steps,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of the ``TOPICS`` modules, keyed by name, in definition order."""
    return {
        name: query
        for module in TOPICS
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
