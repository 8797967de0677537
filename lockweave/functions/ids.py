"""Classify node ids by their first letter, regardless of the source column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PROCESS_PREFIX = "P"
RESOURCE_PREFIX = "R"


def is_process(node: Column | str) -> Column:
    """Return true for ids that start with a capital P."""
    return F.startswith(node, F.lit(PROCESS_PREFIX))


def is_resource(node: Column | str) -> Column:
    """Return true for ids that start with a capital R."""
    return F.startswith(node, F.lit(RESOURCE_PREFIX))


def node_kind(node: Column | str) -> Column:
    """Classify a node id as ``process``, ``resource`` or ``other``."""
    return (
        F.when(is_process(node), "process")
        .when(is_resource(node), "resource")
        .otherwise("other")
    )
