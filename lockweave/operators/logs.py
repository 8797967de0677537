"""Analyses of raw log lines that track the source line or file of each result.

``lines`` has the columns ``(line_id, log_file, line)``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.functions.lines import validate_format
from lockweave.functions.rings import ring_edges
from lockweave.operators.cycles import MAX_CYCLE_LEN, find_cycles
from lockweave.operators.deadlocks import join_cycle_edges, count_cycles_and_processes
from lockweave.operators.events import build_event_edges, parse_events, tokenized
from lockweave.operators.graph import (
    EDGE_KEYS,
    degrees,
    deduplicate_edges,
    compute_graph_size,
)
from lockweave.plans.checkpoints import checkpoint
from lockweave.plans.joins import tiled_join

_FILE_KEYS = ["log_file"]


def parse_line_edges(lines: DataFrame) -> DataFrame:
    """Parse WAIT and HOLD lines into edges with ``src``, ``dst`` and a string ``ts``."""
    return build_event_edges(parse_events(lines))


def audit_log_format(lines: DataFrame) -> DataFrame:
    """Return the line count and first line ID for each file and format ``verdict``."""
    return (
        tokenized(lines)
        .groupBy("log_file", validate_format("tokens").alias("verdict"))
        .agg(F.count("*").alias("lines"), F.min("line_id").alias("first_line_id"))
    )


def get_earliest_lines(
    lines: DataFrame, keep: tuple[str, ...] = ("log_file", "line")
) -> DataFrame:
    """Return each edge's earliest line and ``first_seen`` time, breaking ties by lowest line ID."""
    earliest = F.min(F.struct(F.col("ts").alias("first_seen"), "line_id", *keep))
    return (
        parse_line_edges(lines)
        .groupBy(*EDGE_KEYS)
        .agg(earliest.alias("first"))
        .select(*EDGE_KEYS, "first.*")
    )


def find_cycle_evidence(lines: DataFrame, max_len: int = MAX_CYCLE_LEN) -> DataFrame:
    """Return every edge of every cycle, with the line and file in which it first appeared."""
    edges = checkpoint(get_earliest_lines(lines, keep=("log_file",)))
    return join_cycle_edges(find_cycles(edges, max_len), edges)


def find_cross_log_cycles(lines: DataFrame, max_len: int = MAX_CYCLE_LEN) -> DataFrame:
    """Return ``(nodes, log_files)`` for cycles that are not fully contained in any single file."""
    edges = checkpoint(deduplicate_edges(parse_line_edges(lines), _FILE_KEYS))
    cycle_edges = checkpoint(find_cycles(edges, max_len)).select(
        "nodes", F.inline(ring_edges("nodes"))
    )
    return (
        tiled_join(cycle_edges, edges, EDGE_KEYS)
        .groupBy("nodes", "log_file")
        .count()
        .groupBy("nodes")
        .agg(F.count("*").alias("log_files"), F.max("count").alias("best_coverage"))
        .filter(F.col("best_coverage") < F.size("nodes"))
        .drop("best_coverage")
    )


def summarize_log_files(lines: DataFrame, max_len: int = MAX_CYCLE_LEN) -> DataFrame:
    """Return the graph size and deadlock counts for each log file.

    All files are searched at once with the file as part of every key, so even a large file is
    distributed across the cluster.
    """
    edges = checkpoint(deduplicate_edges(parse_line_edges(lines), _FILE_KEYS))
    deadlocks = count_cycles_and_processes(
        find_cycles(edges, max_len, by=_FILE_KEYS), _FILE_KEYS
    )
    return (
        lines.select(*_FILE_KEYS)
        .distinct()
        .join(
            compute_graph_size(degrees(edges, _FILE_KEYS), _FILE_KEYS),
            _FILE_KEYS,
            "left",
        )
        .join(
            deadlocks.withColumnRenamed("processes", "deadlocked_processes"),
            _FILE_KEYS,
            "left",
        )
        .fillna(0)
    )
