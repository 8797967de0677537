"""Shared helpers for building small test inputs and collecting results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from lockweave.sources.datasets import EVENT_SCHEMA, SCHEMAS

START = datetime(2026, 2, 10)

# Force small inputs through the large-input code paths: disable broadcast joins and split hot keys.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.lockweave.hotKeyRows": "4",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_arrow_table(rows, schema):
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def frame(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_edge_df(spark, edges):
    return frame(spark, sorted(edges), "src string, dst string")


def make_event_rows(events, first_id=1):
    """Build full event rows from ``(second, level, process, resource[, received_second])`` tuples."""
    return [
        (
            event_id,
            timestamp_at(second),
            level,
            process,
            resource,
            timestamp_at(received[0] if received else second or 0),
        )
        for event_id, (second, level, process, resource, *received) in enumerate(
            events, first_id
        )
    ]


def make_event_df(spark, events, first_id=1):
    return frame(spark, make_event_rows(events, first_id), EVENT_SCHEMA)


def make_log_line_df(spark, lines, log_file="host.log"):
    rows = [(line_no, log_file, line) for line_no, line in enumerate(lines)]
    return frame(spark, rows, SCHEMAS["lock_log"])


def ring(*nodes):
    return list(zip(nodes, nodes[1:] + nodes[:1]))


def make_diamond_ring(num_processes, tag=""):
    """Return edges for a ring of processes, each waiting for two resources held by the next."""
    process_ids = [f"P{tag}{index}" for index in range(num_processes)]
    return [
        edge
        for waiter, holder in ring(*process_ids)
        for resource in (f"R{waiter[1:]}a", f"R{waiter[1:]}b")
        for edge in ((waiter, resource), (resource, holder))
    ]


def make_alternating_node_ids(count, tag=""):
    """Return ``count`` node IDs, alternating between processes and resources."""
    return [f"{'PR'[index % 2]}{tag}{index}" for index in range(count)]


def edges_to_events(edges, second=0, step=0):
    """Convert each edge to the WAIT or HOLD event that produces it."""
    return [
        (
            second + index * step,
            *(("HOLD", dst, src) if src[0] == "R" else ("WAIT", src, dst)),
        )
        for index, (src, dst) in enumerate(edges)
    ]


def write_datasets(folder, **rows):
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, query, **dataframes):
    """Run a DuckDB query over the datasets in ``data_dir`` and any DataFrames passed by name."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()


def collect_rows(result):
    """Collect the rows of a DataFrame or Arrow table as tuples, converting list values to tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_multiset(result):
    return Counter(collect_rows(result))


def count_input_rows(spark, action):
    """Run ``action`` and return the number of rows its stages read from files."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_while_writing(table_name, *, committed=False):
    """Simulate a crash once a table's data is written, before or just after its ``_SUCCESS`` marker."""
    original_write = DataFrameWriter.parquet

    def write_then_crash(writer, path):
        original_write(writer, path)
        output_dir = Path(path)
        if output_dir.parent.name == table_name:
            if not committed:
                (output_dir / "_SUCCESS").unlink()
            raise SimulatedCrash(table_name)

    with mock.patch.object(DataFrameWriter, "parquet", write_then_crash):
        yield
