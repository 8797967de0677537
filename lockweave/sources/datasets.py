"""Explicit schemas and a reader for the lock-monitoring Parquet datasets."""

from pyspark.sql import DataFrame, SparkSession

EVENT_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, level string, process_id string, resource_id string, "
    "received_at timestamp_ntz"
)

SCHEMAS = {
    "lock_log": "line_id bigint, log_file string, line string",
    "lock_events": EVENT_SCHEMA,
    "lock_events_next": EVENT_SCHEMA,
    "lock_trace": EVENT_SCHEMA,
    "cycle_reports": "report_id bigint, reported_at timestamp_ntz, nodes array<string>",
    "probe_paths": "probe_id bigint, sent_at timestamp_ntz, nodes array<string>",
    "process_outcomes": "process_id string, ended_at timestamp_ntz, hung boolean",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
