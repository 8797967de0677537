"""DuckDB reference queries for :mod:`lockweave.queries.deadlocks`."""

from lockweave.queries.inputs_sql import (
    EVENT_CYCLES_CTE,
    EVENT_GRAPH_CTE,
    LOCKS_CTE,
    CONCURRENT_CYCLES_SQL,
    build_cycles_cte,
)

_FOLLOWING_ROWS_FRAME = "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"

DEADLOCK_CYCLES = f"""
WITH RECURSIVE {EVENT_CYCLES_CTE}
SELECT cycle, cycle_len, row_number() OVER (ORDER BY cycle_len, nodes) AS pos FROM cycles
"""

DEADLOCK_CYCLES_PRUNED = f"""
WITH RECURSIVE {EVENT_GRAPH_CTE},
walks(root, head, nodes) AS (
    SELECT src, dst, [src, dst] FROM edges WHERE src <> dst
    UNION ALL
    SELECT root, dst, min(list_append(nodes, dst))
    FROM walks JOIN edges ON src = head
    WHERE NOT list_contains(nodes, dst) AND len(nodes) < 25
    GROUP BY root, dst
),
closed AS (
    SELECT nodes, list_position(nodes, list_min(nodes)) AS start
    FROM walks JOIN edges ON src = head AND dst = root
)
SELECT DISTINCT array_to_string(nodes[start:] || nodes[:start - 1], ' ') AS cycle,
       len(nodes) AS cycle_len
FROM closed
"""

CYCLE_COUNTS_BY_LENGTH = f"""
WITH RECURSIVE {EVENT_CYCLES_CTE}
SELECT coalesce(cycle_len, 0) AS cycle_len, count(DISTINCT cycle) AS cycles,
       count(DISTINCT src) FILTER (src LIKE 'P%') AS processes
FROM links GROUP BY ROLLUP (links.cycle_len)
"""

DEADLOCKED_PROCESSES = f"""
WITH RECURSIVE {EVENT_CYCLES_CTE} SELECT DISTINCT src AS process_id FROM links WHERE src LIKE 'P%'
"""

CYCLE_FORMATION = f"""
WITH RECURSIVE {EVENT_CYCLES_CTE} SELECT *, formed_at::DATE AS formed_date FROM formed
"""

DEADLOCK_TIMELINE = f"""
WITH RECURSIVE {EVENT_CYCLES_CTE}
SELECT formed_at::DATE AS formed_date, count(*) AS deadlocks
FROM formed WHERE formed_at IS NOT NULL GROUP BY 1
"""

RECURRING_DEADLOCKS = f"""
WITH RECURSIVE {EVENT_CYCLES_CTE},
complete AS (
    SELECT cycle, ts::DATE AS day FROM links JOIN arcs USING (src, dst) WHERE ts IS NOT NULL
    GROUP BY cycle, cycle_len, day HAVING count(DISTINCT pos) = cycle_len
)
SELECT cycle, count(*) AS days, min(day) AS first_day, max(day) AS last_day
FROM complete GROUP BY cycle HAVING count(*) >= 2
"""

UNRESOLVED_DEADLOCKS = f"""
WITH RECURSIVE {LOCKS_CTE},
standing AS (
    SELECT 0 AS scope, process_id AS src, resource_id AS dst FROM dated w
    WHERE is_wait AND NOT EXISTS (
        FROM dated h WHERE NOT h.is_wait AND h.process_id = w.process_id
        AND h.resource_id = w.resource_id AND h.ts >= w.ts)
    UNION
    SELECT 0, resource_id, process_id FROM dated WHERE NOT is_wait
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY ts DESC, event_id DESC) = 1
),
{build_cycles_cte("standing")}
SELECT cycle, cycle_len FROM cycles
"""

CONCURRENT_DEADLOCKS = f"""
WITH RECURSIVE marks AS (
    SELECT DISTINCT event_id, ts, upper(level) AS level, process_id, resource_id FROM lock_events
    WHERE ts IS NOT NULL AND process_id IS NOT NULL AND resource_id IS NOT NULL
),
spans(src, dst, begins, ends) AS (
    SELECT process_id, resource_id, ts, min(ts) FILTER (level IN ('HOLD', 'TIMEOUT')) OVER (
        PARTITION BY process_id, resource_id ORDER BY ts, level = 'HOLD', event_id {_FOLLOWING_ROWS_FRAME})
    FROM marks QUALIFY level = 'WAIT'
    UNION ALL
    SELECT resource_id, process_id, ts, least(
        min(ts) FILTER (level = 'HOLD') OVER (
            PARTITION BY resource_id ORDER BY ts, event_id {_FOLLOWING_ROWS_FRAME}),
        min(ts) FILTER (level = 'RELEASE') OVER (
            PARTITION BY process_id, resource_id ORDER BY ts, event_id {_FOLLOWING_ROWS_FRAME}))
    FROM marks QUALIFY level = 'HOLD'
),
{CONCURRENT_CYCLES_SQL}
"""

DEADLOCK_TRIGGERS = f"""
WITH RECURSIVE {EVENT_CYCLES_CTE},
closers AS (
    SELECT cycle, src, dst, first_seen AS closed_at FROM links JOIN edges USING (src, dst)
    WHERE cycle_len > 2 AND first_seen IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cycle ORDER BY first_seen DESC, src DESC) = 1
)
SELECT c.src, c.dst, closed_at, count(DISTINCT cycle) AS cycles,
       count(DISTINCT l.src) FILTER (l.src LIKE 'P%') AS processes
FROM closers c JOIN links l USING (cycle) GROUP BY 1, 2, 3
"""

HOURLY_CONGESTION = f"""
WITH RECURSIVE {EVENT_GRAPH_CTE},
dated_edges AS (SELECT * FROM edges WHERE first_seen IS NOT NULL),
{build_cycles_cte("dated_edges")},
formed AS (
    SELECT date_trunc('hour', max(first_seen)) AS hour_start
    FROM links JOIN edges USING (src, dst) GROUP BY cycle
),
traffic AS (
    SELECT date_trunc('hour', ts) AS hour_start, count(*) FILTER (is_wait) AS waits,
           count(*) FILTER (NOT is_wait) AS holds,
           count(DISTINCT process_id) FILTER (is_wait) AS waiting_processes,
           count(DISTINCT resource_id) FILTER (is_wait) AS awaited_resources
    FROM dated GROUP BY 1
)
SELECT *, (SELECT count(*) FROM formed f WHERE f.hour_start = t.hour_start) AS deadlocks_formed
FROM traffic t
"""

DEADLOCK_RESOURCE_IMPACT = f"""
WITH RECURSIVE {EVENT_CYCLES_CTE}
SELECT r.src AS resource_id, count(DISTINCT cycle) AS cycles,
       count(DISTINCT p.src) FILTER (p.src LIKE 'P%') AS processes,
       min(r.cycle_len) AS shortest_len,
       (SELECT count(*) FROM edges e WHERE e.dst = r.src) AS waiters
FROM links r JOIN links p USING (cycle) WHERE r.src LIKE 'R%' GROUP BY r.src
"""

SHORTEST_DEADLOCK_PER_PROCESS = f"""
WITH RECURSIVE {EVENT_CYCLES_CTE}
SELECT src AS process_id, cycle, cycle_len FROM links WHERE src LIKE 'P%'
QUALIFY row_number() OVER (PARTITION BY src ORDER BY cycle_len, nodes) = 1
"""

CANONICAL_REPORTED_CYCLES = """
WITH turned AS (
    SELECT DISTINCT *, unnest(range(0, greatest(len(nodes), 1))) AS shift
    FROM cycle_reports WHERE list_count(nodes) = len(nodes)
),
canonical AS (
    SELECT reported_at, min(nodes[shift + 1:] || nodes[:shift]) AS form
    FROM turned GROUP BY report_id, reported_at
)
SELECT coalesce(array_to_string(form, ' '), '') AS cycle, len(form) AS cycle_len,
       count(*) AS reports, min(reported_at) AS first_reported_at
FROM canonical GROUP BY form
"""

WATCHDOG_COVERAGE = f"""
WITH RECURSIVE {EVENT_CYCLES_CTE},
delays AS (
    SELECT cycle, reports, (epoch_us(first_reported_at) - epoch_us(formed_at)) // 1000000 AS delay
    FROM formed LEFT JOIN ({CANONICAL_REPORTED_CYCLES}) USING (cycle)
)
SELECT cycle_len, count(*) AS cycles, count(reports) AS reported,
       max(delay) FILTER (delay >= 0) AS longest_delay_seconds
FROM cycles JOIN delays USING (cycle) GROUP BY cycle_len
"""

REPORTED_CYCLE_CHECK = f"""
WITH {EVENT_GRAPH_CTE},
reports AS (SELECT DISTINCT report_id, coalesce(nodes, []) AS nodes FROM cycle_reports),
known AS (
    SELECT report_id, first_seen
    FROM (SELECT *, unnest(range(1, len(nodes) + 1)) AS pos FROM reports)
    JOIN edges ON src = nodes[pos] AND dst = nodes[pos % len(nodes) + 1]
)
SELECT reports.report_id, len(nodes) AS claimed_edges, count(known.report_id) AS known_edges,
       max(first_seen) AS formed_at,
       len(nodes) >= 2 AND len(list_distinct(nodes)) = len(nodes) AND known_edges = len(nodes)
           AS confirmed
FROM reports LEFT JOIN known USING (report_id) GROUP BY reports.report_id, nodes
"""
