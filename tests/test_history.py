"""Test deadlock history, lock intervals and wait-time attribution on hand-computed cases."""

import random

from lockweave.jobs.traces import store_intervals
from lockweave.operators import deadlocks, history
from lockweave.operators.blame import wait_time_blame
from lockweave.operators.cycles import find_cycles
from lockweave.operators.events import build_event_edges
from lockweave.operators.graph import get_first_seen_edges
from lockweave.operators.spans import join_overlapping_spans
from lockweave.operators.spells import intervals_to_spans, compute_usage_profile
from lockweave.queries import inputs
from lockweave.sources.datasets import SCHEMAS
from tests.support import (
    edges_to_events,
    timestamp_at,
    collect_multiset,
    make_event_df,
    frame,
    ring,
    collect_rows,
)

FOUR_NODE_CYCLE = ("P1", "R2", "P2", "R1")


def concurrent(events):
    return history.find_concurrent_cycles(history.build_active_spans(events))


def test_deadlock_ends_and_recurs_with_repeated_waits_timeouts_and_releases(spark):
    events = [
        (0, "WAIT", "P1", "R2"),
        (1, "HOLD", "P1", "R2"),
        (2, "HOLD", "P2", "R2"),
        (3, "HOLD", "P1", "R1"),
        (4, "WAIT", "P1", "R2"),
        (5, "WAIT", "P2", "R1"),
        (6, "WAIT", "P2", "R1"),
        (7, "RELEASE", "P1", "R2"),
        (10, "timeout", "P2", "R1"),
        (20, "WAIT", "P2", "R1"),
        (30, "RELEASE", "P1", "R1"),
        (40, "HOLD", "P1", "R1"),
        (50, "HOLD", "X", "X"),
        (51, "WAIT", "X", "X"),
    ]
    assert sorted(collect_rows(concurrent(make_event_df(spark, events)))) == [
        (FOUR_NODE_CYCLE, timestamp_at(5), timestamp_at(10)),
        (FOUR_NODE_CYCLE, timestamp_at(20), timestamp_at(30)),
        (FOUR_NODE_CYCLE, timestamp_at(40), None),
    ]


def test_only_releases_and_timeouts_end_active_deadlocks(spark, small_dir):
    events = inputs.events(spark, small_dir).filter("upper(level) IN ('WAIT', 'HOLD')")
    active_deadlocks = concurrent(events).filter("ended_at IS NULL").select("nodes")
    assert collect_multiset(active_deadlocks) == collect_multiset(
        find_cycles(history.get_current_edges(events))
    )


def test_latest_edge_closes_cycle_and_report_coverage_ignores_rotation(spark):
    alternate_path = [("R2", "P3"), ("P3", "R1")]
    events = edges_to_events([*alternate_path, *ring(*FOUR_NODE_CYCLE)], step=1) + [
        (99, "WAIT", "P1", "R2")
    ]
    edges = get_first_seen_edges(build_event_edges(make_event_df(spark, events)))
    cycles = find_cycles(edges)
    assert collect_rows(deadlocks.find_closing_edges(cycles, edges)) == [
        ("R1", "P1", timestamp_at(5), 2, 3)
    ]

    reports = [
        (1, timestamp_at(65), [*FOUR_NODE_CYCLE[2:], *FOUR_NODE_CYCLE[:2]]),
        (2, timestamp_at(70), list(FOUR_NODE_CYCLE)),
    ]
    reports = frame(
        spark,
        [*reports, (3, timestamp_at(6), list(FOUR_NODE_CYCLE[::-1]))],
        SCHEMAS["cycle_reports"],
    )
    coverage = deadlocks.compute_report_coverage(
        deadlocks.compute_formation_times(cycles, edges), reports
    )
    assert collect_rows(coverage) == [(4, 2, 1, 60)]


def test_overlap_join_matches_each_pair_once_for_any_span_length(spark):
    rng = random.Random(0)
    starts = [rng.randrange(-(2**30), 2 ** rng.randrange(20, 42)) for _ in range(150)]
    spans = [
        (n % 2, n, start, start + 2 ** rng.randrange(45))
        for n, start in enumerate(starts)
    ]
    spans_df = frame(spark, spans, "key bigint, one bigint, begins bigint, ends bigint")
    joined_df = join_overlapping_spans(
        spans_df, spans_df.withColumnRenamed("one", "two"), ["key"]
    )
    pairs = ((a, b) for a in spans for b in spans if a[0] == b[0])
    intersections = ((a, b, max(a[2], b[2]), min(a[3], b[3])) for a, b in pairs)
    assert sorted(collect_rows(joined_df)) == sorted(
        (*a[:2], b[1], start, end) for a, b, start, end in intersections if start < end
    )


def test_intervals_usage_profile_and_blame_for_blocking_chain(spark, tmp_path):
    events = [
        (0, "HOLD", "Proot", "R1"),
        (0, "HOLD", "Pmid", "R2"),
        (5, "WAIT", "Proot", "R1"),
        (10, "WAIT", "Pleaf", "R2"),
        (20, "WAIT", "Pmid", "R1"),
        (25, "RELEASE", "Pmid", "R1"),
        (50, "RELEASE", "Proot", "R1"),
        (60, "HOLD", "Pmid", "R1"),
        (70, "TIMEOUT", "Pleaf", "R2"),
        (None, "WAIT", "Pleaf", "R2"),
        (100, "INFO", "Pleaf", "R3"),
    ]
    events_df = make_event_df(spark, events)
    store_intervals(events_df, str(tmp_path))
    intervals, quarantine = store_intervals(events_df.union(events_df), str(tmp_path))
    assert sorted(collect_rows(intervals.read())) == [
        ("Pleaf", "R2", "WAIT", timestamp_at(10), timestamp_at(70), "TIMEOUT"),
        ("Pmid", "R1", "HOLD", timestamp_at(60), None, None),
        ("Pmid", "R1", "WAIT", timestamp_at(20), timestamp_at(60), "HOLD"),
        ("Pmid", "R2", "HOLD", timestamp_at(0), None, None),
        ("Proot", "R1", "HOLD", timestamp_at(0), timestamp_at(50), "RELEASE"),
    ]
    reasons = sorted(row[:2] for row in collect_rows(quarantine.read()))
    assert reasons == [(6, "ends_nothing"), (10, "incomplete")]

    spans = intervals_to_spans(intervals.read(), events_df)
    assert sorted(collect_rows(compute_usage_profile(spans))) == [
        ("R1", 2, 90, 1, 50, 90, 1, 40, 0),
        ("R2", 1, 100, 1, None, 100, 1, 60, 1),
    ]
    assert sorted(collect_rows(wait_time_blame(spans))) == [
        ("Pmid", 60, 60, 20),
        ("Proot", 30, 60, 60),
    ]
