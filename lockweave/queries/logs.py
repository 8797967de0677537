"""Queries and jobs that process text logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockweave.jobs import loading, report
from lockweave.operators import logs
from lockweave.operators.deadlocks import format_cycles
from lockweave.plans.checkpoints import new_scratch_path
from lockweave.queries import inputs
from lockweave.sources.generator import write_ring_log
from lockweave.sources.textlogs import read_logs


def deadlock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report for the text logs and return its lines without the timing section."""
    log_report = report.build_report(
        read_logs(spark, inputs.export_logs(spark, data_dir))
    )
    log_report.write(f"{new_scratch_path(spark, 'report')}/report.txt")
    return log_report.lines.filter(F.col("section") != report.TIMING_SECTION)


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest text logs into an event table, quarantining short lines, and return the events."""
    output_dir = new_scratch_path(spark, "ingest")
    event_table, _ = loading.ingest_logs(
        spark, inputs.export_logs(spark, data_dir), output_dir
    )
    return event_table.read()


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the distinct edges from the text logs with their first-seen timestamps."""
    path = new_scratch_path(spark, "graph")
    return loading.build_graph(spark, inputs.export_logs(spark, data_dir), path).read()


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the earliest log line for each edge and return the retained lines."""
    return loading.compact_logs(
        inputs.read_log_lines(spark, data_dir), new_scratch_path(spark, "archive")
    )


def log_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines by file and format validation result."""
    return logs.audit_log_format(inputs.read_log_lines(spark, data_dir))


def per_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize graph size, cycles and deadlocked processes for each log file independently."""
    return logs.summarize_log_files(inputs.read_log_lines(spark, data_dir))


def deadlock_log_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cycle edge, with the log line where the edge first appeared."""
    evidence = format_cycles(
        logs.find_cycle_evidence(inputs.read_log_lines(spark, data_dir))
    )
    return evidence.select(
        "cycle", "pos", "src", "dst", "first_seen", "line_id", "log_file"
    )


def cross_log_deadlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distributed deadlocks: cycles not fully contained in any single host's log."""
    return format_cycles(
        logs.find_cross_log_cycles(inputs.read_log_lines(spark, data_dir))
    )


def ring_log_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic load-test log with known deadlocks, using one step per input log line."""
    num_steps = inputs.read_log_lines(spark, data_dir).count()
    return write_ring_log(spark, new_scratch_path(spark, "ring-log"), num_steps)
