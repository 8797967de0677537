"""Test crash recovery and idempotency of the batch jobs."""

from collections import Counter

import pytest
from lockweave.jobs.resumable import ResumableSearch
from lockweave.operators.events import build_event_edges
from lockweave.operators.graph import get_first_seen_edges
from tests import brute_force
from tests.support import (
    SimulatedCrash,
    make_alternating_node_ids,
    timestamp_at,
    collect_multiset,
    make_edge_df,
    ring,
    stop_while_writing,
)


def test_search_resumes_only_from_completed_stages(spark, tmp_path):
    edges = [
        edge
        for size in range(2, 14)
        for edge in ring(*make_alternating_node_ids(size, f"{size}_"))
    ]

    def make_search():
        return ResumableSearch(spark, str(tmp_path), max_len=12)

    with pytest.raises(ValueError, match="no saved progress"):
        make_search().run()
    make_search().run(make_edge_df(spark, edges), stop_at=5)
    with stop_while_writing("stages"), pytest.raises(SimulatedCrash):
        make_search().run()
    assert make_search().covered() == 5
    make_search().run(stop_at=6)
    make_search().run()

    cycles = brute_force.cycles(edges, 12)
    run_by_cycle = {nodes: 1 + (len(nodes) > 5) + (len(nodes) > 6) for nodes in cycles}
    assert collect_multiset(make_search().cycles()) == Counter(run_by_cycle.items())
    files_before_rerun = sorted(tmp_path.rglob("*"))
    make_search().run()
    assert sorted(tmp_path.rglob("*")) == files_before_rerun
