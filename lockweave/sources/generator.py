"""Synthetic lock logs of any size with known deadlocks, for load and acceptance tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockweave.functions.lines import HOLD, WAIT

DEFAULT_STEPS = 499_999
# Format of a generated line, and the number of IDs skipped between consecutive rings.
LINE_FORMAT = "2025-10-31 12:15:59  %s P%s  R%s"
IDS_BETWEEN_RINGS = 5


def ring_log(
    spark: SparkSession, steps: int = DEFAULT_STEPS, ring_size: int = 10
) -> DataFrame:
    """Generate ``(step, pos, line)`` log rows with ``steps // ring_size`` disjoint deadlocks.

    Each step adds a process that holds its own resource and waits for the previous process's.
    The last process in a ring also holds the resource that the first one waits for, closing a
    cycle of ``2 * ring_size`` nodes. Lines are generated in order, without a shuffle.
    """
    if steps < 0 or ring_size < 1:
        raise ValueError(
            "steps must not be negative, and a ring needs at least one process"
        )
    processes = spark.range(1, steps + 1).selectExpr(
        "id AS step",
        f"id + {IDS_BETWEEN_RINGS} * ((id - 1) div {ring_size:d}) AS process",
    )
    events = processes.selectExpr(
        "*",
        f"stack(3, 1L, '{WAIT}', 1, 2L, '{HOLD}', 0, 3L, '{HOLD}', {ring_size:d}) AS (pos, level, back)",
    )
    line = F.format_string(
        LINE_FORMAT, "level", "process", F.col("process") - F.col("back")
    )
    return events.filter(f"pos < 3 OR step % {ring_size:d} = 0").select(
        "step", "pos", line.alias("line")
    )


def write_ring_log(
    spark: SparkSession, folder: str, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Write :func:`ring_log` to a new folder as text and return the generated DataFrame."""
    log_df = ring_log(spark, steps)
    log_df.select("line").write.text(folder)
    return log_df
