"""Convert a lock manager trace into persisted lock intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.functions.lines import RELEASE, TIMEOUT
from lockweave.operators.spells import (
    IS_COMPLETE,
    build_lock_intervals,
    build_transitions,
)
from lockweave.plans.checkpoints import checkpoint, union_all
from lockweave.sources.tables import CommitTable

SPELL_SCHEMA = (
    "process_id string, resource_id string, kind string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, ended_by string"
)
QUARANTINE_SCHEMA = (
    "event_id bigint, reason string, ts timestamp_ntz, level string, process_id string, "
    "resource_id string"
)


def store_intervals(
    trace: DataFrame, output_dir: str
) -> tuple[CommitTable, CommitTable]:
    """Write the ``spells`` (lock intervals) and ``quarantine`` tables; a rerun overwrites both.

    Quarantines rows missing an id or timestamp, and releases or timeouts that close no interval.
    """
    intervals = CommitTable(trace.sparkSession, f"{output_dir}/spells", SPELL_SCHEMA)
    quarantine = CommitTable(
        trace.sparkSession, f"{output_dir}/quarantine", QUARANTINE_SCHEMA
    )
    transitions = checkpoint(build_transitions(trace))
    invalid_by_reason = {
        "incomplete": trace.filter(f"NOT ({IS_COMPLETE})").distinct(),
        "ends_nothing": transitions.filter(
            F.col("level").isin(RELEASE, TIMEOUT) & F.isnull("closes")
        ),
    }
    invalid_dfs = (
        df.withColumn("reason", F.lit(reason))
        for reason, df in invalid_by_reason.items()
    )
    quarantine.replace(union_all(invalid_dfs))
    intervals.replace(build_lock_intervals(transitions))
    return intervals, quarantine
