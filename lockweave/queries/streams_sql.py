"""DuckDB SQL that reproduces the final results of :mod:`lockweave.queries.streams`."""

from lockweave.queries.inputs_sql import (
    EVENT_CYCLES_CTE,
    EVENT_GRAPH_CTE,
    HOTSPOTS_CTE,
    LOCKS_CTE,
    LOG_LINES_CTE,
    build_cycles_cte,
)

_ON_TIME_EVENTS_CTE = f"""{LOCKS_CTE},
timely AS (
    SELECT * FROM arcs
    WHERE ts BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR
)"""

STREAM_LOG_INGEST = f"WITH {LOG_LINES_CTE} SELECT log_file, src, dst, ts FROM arcs"

STREAM_EVENT_DEDUP = """
SELECT DISTINCT event_id,
       CASE WHEN ts IS NULL OR level IS NULL OR process_id IS NULL OR resource_id IS NULL
                 THEN 'invalid'
            WHEN upper(level) NOT IN ('WAIT', 'HOLD') THEN 'ignored'
            WHEN received_at > ts + INTERVAL 1 HOUR THEN 'late'
            WHEN ts > received_at + INTERVAL 1 HOUR THEN 'early'
            ELSE 'accepted' END AS route,
       ts, level, process_id, resource_id
FROM lock_events
"""

STREAM_EDGE_UPSERT = f"""
WITH {LOCKS_CTE}
SELECT src, dst, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS events
FROM arcs GROUP BY src, dst
"""

STREAM_GRAPH_DASHBOARD = f"""
WITH {EVENT_GRAPH_CTE}, {HOTSPOTS_CTE}
SELECT 'top_' || kind AS metric, pos, node, degree AS value FROM hotspots
UNION ALL SELECT 'processes', 1, NULL, count(*) FROM vertices WHERE node LIKE 'P%'
UNION ALL SELECT 'resources', 1, NULL, count(*) FROM vertices WHERE node LIKE 'R%'
UNION ALL SELECT 'edges', 1, NULL, count(*) FROM edges
"""

STREAM_DEADLOCK_ALERTS = f"""
WITH RECURSIVE {EVENT_CYCLES_CTE},
arrivals AS (SELECT src, dst, min(received_at) AS arrived_at FROM arcs GROUP BY src, dst)
SELECT cycle, cycle_len, max(arrived_at) AS completed_at
FROM links JOIN arrivals USING (src, dst) GROUP BY cycle, cycle_len
"""

STREAM_WINDOW_DEADLOCKS = f"""
WITH RECURSIVE {_ON_TIME_EVENTS_CTE},
windowed AS (
    SELECT DISTINCT time_bucket(INTERVAL 30 MINUTE, ts) - to_minutes(unnest([0, 30])) AS scope,
           src, dst
    FROM timely
),
{build_cycles_cte("windowed")}
SELECT scope AS window_start, cycle, cycle_len FROM cycles
"""

STREAM_WINDOW_CONTENTION = f"""
WITH {_ON_TIME_EVENTS_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, resource_id,
       count(*) FILTER (is_wait) AS waits, count(*) FILTER (NOT is_wait) AS holds,
       count(DISTINCT process_id) FILTER (is_wait) AS waiters
FROM timely GROUP BY 1, 2
"""

STREAM_RETRY_STORMS = f"""
WITH {_ON_TIME_EVENTS_CTE},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY src, dst ORDER BY ts) + INTERVAL 300 SECOND AS gap
    FROM timely WHERE is_wait
),
bursts AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY src, dst ORDER BY ts) AS burst FROM marked
)
SELECT process_id, resource_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS attempts
FROM bursts GROUP BY process_id, resource_id, burst HAVING count(*) >= 5
"""

STREAM_WAIT_TIMEOUTS = f"""
WITH {_ON_TIME_EVENTS_CTE},
closing AS (
    SELECT *, min(ts) FILTER (NOT is_wait)
              OVER (PARTITION BY process_id, resource_id ORDER BY ts DESC) AS granted_at
    FROM timely
),
spells AS (
    SELECT *, min(ts) OVER (PARTITION BY process_id, resource_id, granted_at) AS waited_from
    FROM closing WHERE is_wait
)
SELECT process_id, resource_id, waited_from,
       count(*) FILTER (ts <= waited_from + INTERVAL 300 SECOND) AS attempts
FROM spells WHERE granted_at IS NULL OR granted_at > waited_from + INTERVAL 300 SECOND
GROUP BY 1, 2, 3
"""

STREAM_LOCK_CONFLICTS = f"""
WITH {_ON_TIME_EVENTS_CTE}
SELECT w.event_id, h.process_id AS holder, w.process_id AS waiter, resource_id,
       max(h.ts) AS held_at
FROM timely w JOIN timely h USING (resource_id)
WHERE w.is_wait AND NOT h.is_wait AND w.process_id <> h.process_id
  AND h.ts BETWEEN w.ts - INTERVAL 60 SECOND AND w.ts
GROUP BY 1, 2, 3, 4
"""
