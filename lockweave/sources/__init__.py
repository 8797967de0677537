"""Sources and sinks: Parquet datasets, text logs, versioned tables and synthetic logs."""
