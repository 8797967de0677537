"""Test when streaming jobs emit results, and that restarts and batch boundaries don't affect them."""

import pytest
from pyspark.errors import StreamingQueryException
from lockweave.sources.textlogs import follow_logs, write_logs
from lockweave.streaming import ingest
from tests.support import (
    edges_to_events,
    timestamp_at,
    frame,
    make_log_line_df,
    ring,
    collect_rows,
    stop_while_writing,
)

FOUR_NODE_CYCLE = ring("P1", "R1", "P2", "R2")

# The first batch ends at second 10,000, so the watermark finalizes events before second 5,800.
# Wait intervals, conflicts, bursts and a cycle all span the watermark or the batch boundary.
FIRST_BATCH = [
    (0, "WAIT", "Pslow", "Ra"),
    (1, "HOLD", "Pslow", "Ra"),
    (10, "WAIT", "Pslow", "Ra"),
    (5700, "WAIT", "Pquick", "Rb"),
    (5710, "WAIT", "Pstuck", "Rb"),
    (5790, "HOLD", "Pother", "Rb"),
    (5810, "WAIT", "Pstuck", "Rb"),
    (5990, "HOLD", "Pquick", "Rb"),
    *((second, "WAIT", "Pretry", "Rc") for second in (9000, 9001, 9500, 9501)),
    *edges_to_events(FOUR_NODE_CYCLE[:3], second=9998, step=1),
]
SECOND_BATCH = [
    (9250, "WAIT", "Pretry", "Rc", 10_001),
    (9490, "HOLD", "Pother", "Rc", 10_002),
    *edges_to_events(FOUR_NODE_CYCLE, second=10_005),
    (11_000, "WAIT", "Pslow", "Ra"),
    (11_001, "HOLD", "Pslow", "Ra"),
    (11_002, "WAIT", "Pslow", "Ra"),
]


def test_log_ingest_recovers_from_mid_batch_failure(spark, tmp_path):
    job = ingest.LogIngest(spark, str(tmp_path / "job"))
    log_dir = str(tmp_path / "logs")
    write_logs(make_log_line_df(spark, ["d t WAIT P1 R1", "d t HOLD P2 R1"]), log_dir)
    for committed in (False, True):
        injected_failure = stop_while_writing("edges", committed=committed)
        with injected_failure, pytest.raises(StreamingQueryException):
            job.catch_up(follow_logs(spark, log_dir))
    job.catch_up(follow_logs(spark, log_dir))
    assert sorted(row[1:3] for row in collect_rows(job.result())) == [
        ("P1", "R1"),
        ("R1", "P2"),
    ]
