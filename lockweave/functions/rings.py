"""Column expressions for cycles, stored as node arrays that do not repeat the first node."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rotate_left(nodes: Column | str, shift: Column) -> Column:
    return F.concat(F.slice(nodes, shift + 1, F.size(nodes)), F.slice(nodes, 1, shift))


def rotate_to_min_node(nodes: Column | str) -> Column:
    """Rotate a cycle of distinct nodes so that its smallest node comes first."""
    return _rotate_left(
        nodes, F.array_position(nodes, F.array_min(nodes)).cast("int") - 1
    )


def smallest_rotation(col_name: str) -> Column:
    """Return the lexicographically smallest rotation. Handles empty arrays and repeated nodes."""
    nodes = F.col(col_name)
    shifts = F.transform(nodes, lambda _, shift: shift)
    return F.aggregate(
        shifts,
        nodes,
        lambda acc, shift: F.when(F.get(nodes, shift) > F.get(acc, 0), acc).otherwise(
            F.least(acc, _rotate_left(nodes, shift))
        ),
    )


def ring_edges(col_name: str) -> Column:
    """Return ``(pos, src, dst)`` for each edge of a cycle, including the closing edge."""
    nodes = F.col(col_name)
    return F.transform(
        nodes,
        lambda node, index: F.struct(
            (index + 1).cast("long").alias("pos"),
            node.alias("src"),
            F.get(nodes, (index + 1) % F.size(nodes)).alias("dst"),
        ),
    )


def format_nodes(nodes: Column | str) -> Column:
    """Format a node array as a space-separated string."""
    return F.array_join(nodes, " ")


def length(nodes: Column | str) -> Column:
    """Return the size of a node array as a ``bigint``."""
    return F.size(nodes).cast("long")
