"""Small edge-case datasets for tests. All records, including the malformed ones, are synthetic."""

import random
from datetime import datetime

from tests.support import (
    START,
    make_alternating_node_ids,
    edges_to_events,
    timestamp_at,
    make_event_rows,
    ring,
)

SECONDS_PER_DAY = 86_400
# A local time that does not exist in New York because it falls in the spring DST gap.
DST_TRANSITION_SECONDS = int((datetime(2026, 3, 8, 2, 30) - START).total_seconds())


def build_datasets():
    rows = make_event_rows(
        [
            *_make_topology_events(),
            *_make_timing_events(),
            *_make_high_contention_events(),
            *_make_random_graph_events(1),
            *_make_malformed_events(),
        ]
    )
    rows += rows[::9]
    next_batch = make_event_rows(_make_next_batch(), first_id=10_000)
    replayed_rows = [
        (*row[:3], "Pchanged", row[4], timestamp_at(40 * SECONDS_PER_DAY))
        for row in rows[:3]
    ]
    return {
        "lock_events": rows,
        "lock_events_next": next_batch + next_batch[:2] + replayed_rows,
        "lock_trace": _make_lock_trace(),
        "lock_log": _make_log_lines(rows),
        "cycle_reports": _make_cycle_reports(),
        "probe_paths": _make_cycle_reports(),
        "process_outcomes": [
            ("Pw1", timestamp_at(0), True),
            ("Pw2", timestamp_at(0), None),
            ("Pw3", None, False),
            ("Pw4", timestamp_at(20 * SECONDS_PER_DAY), None),
            ("Pnever", datetime(2026, 2, 23), False),
        ],
    }


def _make_topology_events():
    edges = [("Pself", "Pself"), ("Rself", "Rself"), ("Pinto", "Rself")]
    for size in (24, 25, 26):
        nodes = make_alternating_node_ids(size, f"{size}_")
        edges += [*ring(*nodes), (f"Pbehind{size}", nodes[1])]
    for index in range(3):
        for side in "ab":
            resource = f"Rd{index}{side}"
            edges += [(f"Pd{index}", resource), (resource, f"Pd{(index + 1) % 3}")]
    chain = make_alternating_node_ids(31, "chain")
    edges += [*zip(chain, chain[1:]), ("Pd0", "Rchain21"), ("P26_0", "Rd0a")]
    edges += ring("job1", "lockA", "p2", "lockB") + ring("P99", "R1", "P100", "R2")
    edges += ring("P\U0001f512", "R'\"\\", "P\uff5e", "R,;")
    edges += ring("Pe\u0301", "R007", "P\xe9", "R7")
    edges += ring("Pk", "Rk") + ring("Pk\x01", "Rk")
    events = edges_to_events(edges, second=100, step=7)
    recurring_edges = ring("P99", "R1", "P100", "R2")
    return (
        events
        + edges_to_events(recurring_edges, 2 * SECONDS_PER_DAY, 1)
        + edges_to_events(recurring_edges, 4 * SECONDS_PER_DAY - 2, 1)
    )


def _make_timing_events():
    events = [
        (second, "WAIT", "Pburst", "Rt")
        for second in (0, 300, 600, 900, 1200, 1501, 1502)
    ]
    events += [(second, "wait", "Pjoin", "Rt") for second in (9000, 9010, 9500, 9510)]
    events += [
        (9250, "WAIT", "Pjoin", "Rt", 9250 + 3600),
        (9251, "WAIT", "Pjoin", "Rt", 9251 + 3601),
        (20_000, "WAIT", "Pearly", "Rt", 20_000 - 3600),
        (20_001, "WAIT", "Pearly", "Rt", 20_001 - 3601),
        (30_000, "WAIT", "Pintime", "Ru"),
        (30_300, "HOLD", "Pintime", "Ru"),
        (30_360, "WAIT", "Plate", "Ru"),
        (30_361, "WAIT", "Plate", "Ru"),
        (30_660.5, "Hold", "Plate", "Ru"),
        (31_000, "HOLD", "Ptie", "Rv"),
        (31_000, "WAIT", "Ptie", "Rv"),
        (31_000, "HOLD", "Ptie2", "Rv"),
        (31_000, "HOLD", "Ptie", "Rv"),
    ]
    events += [
        (40_000 + index, "WAIT", f"Ps{index % 2}", "Rspike") for index in range(22)
    ]
    return events + edges_to_events(
        ring("Pz1", "Rz1", "Pz2", "Rz2"), DST_TRANSITION_SECONDS, 700
    )


def _make_high_contention_events():
    events = [(index * 200, "WAIT", f"Pw{index}", "Rhub") for index in range(30)]
    events += [
        (index * 500 + 50, "HOLD", f"Pw{index // 2}", "Rhub") for index in range(12)
    ]
    for process in range(9):
        requested_resources = range(
            process // 8, (4, 5, 6)[process % 3] + 4 * (process > 5)
        )
        events += [
            (SECONDS_PER_DAY + process, "WAIT", f"Pw{process}", f"Rset{index}")
            for index in requested_resources
        ]
    return events


def _make_random_graph_events(seed):
    rng = random.Random(seed)
    events = []
    for subgraph in range(8):
        for _ in range(22):
            second = subgraph * 2 * SECONDS_PER_DAY + rng.randrange(40) * rng.choice(
                (30, 30, 5000)
            )
            level = rng.choice(("WAIT", "WAIT", "HOLD"))
            pair = (
                f"Pi{subgraph}_{rng.randrange(4)}",
                f"Ri{subgraph}_{rng.randrange(4)}",
            )
            events.append((second, level, *pair, second + rng.randrange(-600, 4000)))
    return events


def _make_malformed_events():
    return [
        (None, "WAIT", "Pundated", "Rundated"),
        (None, "HOLD", "Pundated", "Rundated"),
        (None, "WAIT", "Phalf", "Rhalf"),
        (77, "HOLD", "Phalf", "Rhalf"),
        (78, "wA\u0131t", "Pdotless", "Rhalf"),
        (5, None, "Pn", "Rn"),
        (5, "WAIT", None, "Rhub"),
        (5, "HOLD", "Pw1", None),
        (None, None, None, None),
        *((5, level, "Pn", "Rn") for level in ("RELEASE", "HOLD:", " WAIT", "WAITING")),
    ]


def _make_lock_trace():
    """Build a trace with random levels, tied and sub-second timestamps, a long cycle and malformed events."""
    rng = random.Random(3)
    levels = (
        "WAIT",
        "wait",
        "HOLD",
        "Release",
        "RELEASE",
        "TIMEOUT",
        "t\u0131meout",
        "INFO",
    )
    events = [
        (
            rng.randrange(400) * interval,
            rng.choice(levels),
            process,
            f"R{rng.randrange(4)}",
        )
        for interval in (0.75, 7000)
        for process in rng.choices(("P1", "P2", "P3", "P4", "job", "R1"), k=150)
    ]
    events += edges_to_events(
        ring(*make_alternating_node_ids(14, "chain")), second=50, step=3
    )
    rows = make_event_rows(
        [
            *events,
            *_make_malformed_events(),
            (40 * SECONDS_PER_DAY, "INFO", "Plast", "Rlast"),
        ]
    )
    return rows + rows[::9]


def _make_next_batch():
    events = [
        (9, "WAIT", "Pundated", "Rundated"),
        (500, "WAIT", "Phalf", "Rhalf"),
        (None, "HOLD", "Pw20", "Rhub"),
        (3, "WAIT", "Pchain10", "Rchain1"),
        (30 * SECONDS_PER_DAY, "RELEASE", "Pw1", "Rhub"),
        *edges_to_events(ring("P99", "R1", "P100", "R2"), second=-SECONDS_PER_DAY),
        *_make_random_graph_events(2)[:25],
    ]
    return [(*event[:4], 40 * SECONDS_PER_DAY) for event in events]


def _make_log_lines(rows):
    file_names = ("a.log", "b c+d%41.log", "_hidden", "007")
    separators = (" ", "\t", "  ", "\xa0", "\u2003", "\x1f", "\x85", "\u2028")
    lines = []
    for index, (_, ts, *fields, _) in enumerate(rows):
        tokens = [*(str(ts).split() if ts else ("no", "time")), *filter(None, fields)]
        separator = separators[index % len(separators)]
        extra_field = f"{separator}extra" * (index % 7 == 0)
        indent = separator * (index % 2)
        lines.append(
            (file_names[index // 5 % 4], indent + separator.join(tokens) + extra_field)
        )
    lines += [
        ("junk.log", line)
        for line in ("", " \t", "a,b,WAIT,P1,R1", "a b WAIT P1\u200bR1")
    ]
    dates = (
        "2026-02-29",
        "2024-02-29",
        "0000-01-01",
        "1582-10-10",
        "2026-2-01",
        "\u0662026-02-01",
    )
    lines += [("a.log", f"{date} 00:00:00 WAIT Pf Rf") for date in dates]
    lines += [
        ("a.log", f"2026-02-01 {t} hold Pf Rf")
        for t in ("24:00:00", "23:59:60", "1:00:00")
    ]
    return [
        (3 * index, file_name, line) for index, (file_name, line) in enumerate(lines)
    ]


def _make_cycle_reports():
    node_lists = [
        ["P99", "R1", "P100", "R2"],
        ["R1", "P100", "R2", "P99"],
        ["R2", "P100", "R1", "P99"],
        ["P99", "R0", "P100", "R2"],
        ["P99", "R1", "P100", "R2", "P99", "R1", "P100", "R2"],
        ["A", "C", "A", "B"],
        ["Pundated", "Rundated"],
        ["Pself"],
        ["Pself", "Pself"],
        ["P99", None, "R2"],
        [None],
        [],
        None,
    ]
    rows = [
        (index, timestamp_at(index) if index % 4 else None, nodes)
        for index, nodes in enumerate(node_lists)
    ]
    return rows + rows[:2]
