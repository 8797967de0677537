"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from lockweave.operators.events import build_event_edges
from lockweave.operators.graph import deduplicate_edges
from lockweave.plans.checkpoints import checkpoint, new_scratch_path
from lockweave.sources.datasets import load
from lockweave.sources.textlogs import write_logs


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collector's raw lock events."""
    return load(spark, data_dir, "lock_events")


def read_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental batch of events that follows ``lock_events``."""
    return load(spark, data_dir, "lock_events_next")


def read_timed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per WAIT or HOLD event."""
    return build_event_edges(events(spark, data_dir))


def read_checkpointed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated edges, checkpointed for queries that read them more than once."""
    return checkpoint(deduplicate_edges(read_timed_edges(spark, data_dir)))


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log lines with their IDs and file names."""
    return load(spark, data_dir, "lock_log")


def export_logs(spark: SparkSession, data_dir: str) -> str:
    """Recreate the original text log files in a scratch directory and return its path."""
    log_dir = new_scratch_path(spark, "logs")
    write_logs(read_log_lines(spark, data_dir), log_dir)
    return log_dir
