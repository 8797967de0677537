"""Query lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lockweave.queries import (
    contention,
    deadlocks,
    estimates,
    graph,
    logs,
    maintenance,
    predictions,
    streams,
    structure,
    traces,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    graph,
    deadlocks,
    structure,
    contention,
    traces,
    logs,
    maintenance,
    estimates,
    predictions,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }
