"""DuckDB reference queries for :mod:`lockweave.queries.contention`."""

from lockweave.queries.inputs_sql import LOCKS_CTE

# ``grants``: the first WAIT per process and resource, and the first HOLD at or after it.
_GRANTS_CTE = f"""{LOCKS_CTE},
starts AS (
    SELECT process_id, resource_id, min(ts) AS first_wait FROM dated WHERE is_wait GROUP BY 1, 2
),
grants AS (
    SELECT process_id, resource_id, first_wait,
           min(ts) FILTER (NOT is_wait AND ts >= first_wait) AS granted_at
    FROM starts JOIN dated USING (process_id, resource_id) GROUP BY 1, 2, 3
)"""

# ``waits``: distinct wait pairs, with counts of waiters per resource and resources per process.
_WAITS_CTE = f"""{LOCKS_CTE},
waits AS (
    SELECT *, count(*) OVER (PARTITION BY resource_id) AS waiters,
           count(*) OVER (PARTITION BY process_id) AS awaited
    FROM (SELECT DISTINCT process_id, resource_id FROM locks WHERE is_wait)
)"""

WAIT_GRANT_TIMES = f"""
WITH {_GRANTS_CTE}
SELECT process_id, resource_id, first_wait, granted_at,
       (epoch_us(granted_at) - epoch_us(first_wait)) // 1000000 AS wait_seconds,
       count(*) FILTER (is_wait AND (granted_at IS NULL OR ts <= granted_at)) AS attempts
FROM grants JOIN dated USING (process_id, resource_id) GROUP BY 1, 2, 3, 4
"""

STARVED_RESOURCES = f"""
WITH {LOCKS_CTE},
marked AS (
    SELECT *, bool_and(is_wait) OVER (PARTITION BY process_id, resource_id) AS starves FROM locks
)
SELECT resource_id, count(DISTINCT process_id) FILTER (is_wait) AS waiters,
       count(DISTINCT process_id) FILTER (starves) AS starved,
       count(DISTINCT process_id) FILTER (NOT is_wait) AS holders,
       min(ts) FILTER (starves) AS starved_since
FROM marked GROUP BY resource_id HAVING starved > 0
"""

HOLDER_AT_WAIT = f"""
WITH {LOCKS_CTE}, holds AS (SELECT * FROM dated WHERE NOT is_wait)
SELECT w.event_id, w.process_id, w.resource_id, h.process_id AS holder, h.ts AS held_at
FROM dated w LEFT JOIN holds h ON h.resource_id = w.resource_id AND h.ts <= w.ts
WHERE w.is_wait
QUALIFY row_number() OVER (PARTITION BY w.event_id ORDER BY h.ts DESC, h.event_id DESC) = 1
"""

RESOURCE_TENURES = f"""
WITH {LOCKS_CTE},
marked AS (
    SELECT *, process_id IS DISTINCT FROM lag(process_id) OVER in_order AS takes_over
    FROM dated WHERE NOT is_wait WINDOW in_order AS (PARTITION BY resource_id ORDER BY ts, event_id)
),
turns AS (
    SELECT *, count(*) FILTER (takes_over) OVER (PARTITION BY resource_id ORDER BY ts, event_id)
           AS turn
    FROM marked
)
SELECT resource_id, turn, process_id, min(ts) AS started_at,
       lead(min(ts)) OVER (PARTITION BY resource_id ORDER BY turn) AS ended_at, count(*) AS holds
FROM turns GROUP BY 1, 2, 3
"""

PEAK_QUEUE_DEPTH = f"""
WITH {_GRANTS_CTE},
depths AS (
    SELECT resource_id, instant, count(*) FILTER (granted_at IS NULL) AS final_depth,
           count(*) FILTER (first_wait <= instant AND (granted_at IS NULL OR instant < granted_at))
               AS depth
    FROM (SELECT DISTINCT resource_id, first_wait AS instant FROM grants)
    JOIN grants USING (resource_id) GROUP BY 1, 2
)
SELECT resource_id, depth AS peak_depth, if(depth > 0, instant, NULL) AS peak_at, final_depth
FROM depths QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY depth DESC, instant) = 1
"""

CONTENTION_EPISODES = f"""
WITH {LOCKS_CTE},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY resource_id ORDER BY ts) + INTERVAL 300 SECOND AS gap
    FROM dated WHERE is_wait
),
episodes AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY resource_id ORDER BY ts) AS episode
    FROM marked
)
SELECT resource_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS waits,
       count(DISTINCT process_id) AS waiters
FROM episodes GROUP BY resource_id, episode HAVING waiters >= 2
"""

CONTENTION_SPIKES = f"""
WITH {LOCKS_CTE},
hourly AS (
    SELECT resource_id, date_trunc('hour', ts) AS hour_start, count(*) AS waits
    FROM dated WHERE is_wait GROUP BY 1, 2
)
SELECT *, coalesce(sum(waits) OVER (
           PARTITION BY resource_id ORDER BY hour_start
           RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
       ), 0)::BIGINT AS prior_waits
FROM hourly QUALIFY waits >= 20 AND 8 * waits > prior_waits
"""

LOCK_ORDER_INVERSIONS = f"""
WITH {LOCKS_CTE},
taken AS (
    SELECT h.resource_id AS earlier, w.resource_id AS later, count(DISTINCT process_id) AS processes
    FROM dated h JOIN dated w USING (process_id)
    WHERE NOT h.is_wait AND w.is_wait AND h.ts <= w.ts GROUP BY 1, 2
)
SELECT a.earlier AS resource_a, a.later AS resource_b, a.processes AS a_first,
       b.processes AS b_first
FROM taken a JOIN taken b ON a.earlier = b.later AND a.later = b.earlier WHERE a.earlier < a.later
"""

CO_AWAITED_RESOURCES = f"""
WITH {_WAITS_CTE}
SELECT a.resource_id AS resource_a, b.resource_id AS resource_b, count(*) AS shared_waiters,
       count(*) / (a.waiters + b.waiters - count(*)) AS jaccard
FROM waits a JOIN waits b USING (process_id) WHERE a.resource_id < b.resource_id
GROUP BY 1, 2, a.waiters, b.waiters HAVING count(*) >= 3
"""

SIMILAR_PROCESSES = f"""
WITH {_WAITS_CTE}, sizeable AS (SELECT * FROM waits WHERE awaited >= 3)
SELECT a.process_id AS process_a, b.process_id AS process_b, count(*) AS shared_resources,
       count(*) / (a.awaited + b.awaited - count(*)) AS jaccard
FROM sizeable a JOIN sizeable b USING (resource_id) WHERE a.process_id < b.process_id
GROUP BY 1, 2, a.awaited, b.awaited HAVING count(*) >= 3 AND jaccard >= 0.8
"""

FREQUENT_RESOURCE_SETS = f"""
WITH RECURSIVE {_WAITS_CTE},
support AS (SELECT greatest(5, count(DISTINCT process_id) / 1000) FROM waits),
supported(process_id, items) AS (
    SELECT process_id, [resource_id] FROM waits WHERE waiters >= (FROM support)
    UNION ALL
    SELECT process_id, list_append(items, resource_id) AS longer
    FROM supported JOIN waits USING (process_id) WHERE resource_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= (FROM support)
)
SELECT array_to_string(items, ' ') AS resources, len(items) AS set_size, count(*) AS processes
FROM supported WHERE len(items) > 1 GROUP BY items
"""
