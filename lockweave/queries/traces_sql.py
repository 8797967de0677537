"""DuckDB SQL equivalents of the queries in :mod:`lockweave.queries.traces`."""

from lockweave.queries.inputs_sql import CONCURRENT_CYCLES_SQL

# ``spells``: wait and hold intervals, built by replaying each (process, resource) pair's events.
_LOCK_INTERVALS_CTE = """
used AS (
    SELECT *, row_number() OVER (PARTITION BY process_id, resource_id ORDER BY ts, event_id) AS step
    FROM (SELECT DISTINCT event_id, ts, upper(level) AS level, process_id, resource_id
          FROM lock_trace
          WHERE ts IS NOT NULL AND process_id IS NOT NULL AND resource_id IS NOT NULL)
),
states(process_id, resource_id, step, state, changed) AS (
    SELECT DISTINCT process_id, resource_id, 0::BIGINT, 'idle', false FROM used
    UNION ALL
    SELECT u.process_id, u.resource_id, u.step,
           CASE WHEN level = 'HOLD' THEN 'holding'
                WHEN (state, level) = ('idle', 'WAIT') THEN 'waiting'
                WHEN (state, level) IN (('waiting', 'TIMEOUT'), ('holding', 'RELEASE')) THEN 'idle'
                ELSE state END AS next,
           next <> state
    FROM states s JOIN used u
      ON (u.process_id, u.resource_id, u.step) = (s.process_id, s.resource_id, s.step + 1)
),
spells AS (
    SELECT process_id, resource_id, state = 'waiting' AS is_wait, ts AS started_at,
           lead(ts) OVER own AS ended_at, lead(level) OVER own AS ended_by,
           epoch_us(ts) AS begins,
           epoch_us(coalesce(lead(ts) OVER own, (SELECT max(ts) FROM used))) AS ends
    FROM states JOIN used USING (process_id, resource_id, step) WHERE changed
    WINDOW own AS (PARTITION BY process_id, resource_id ORDER BY step)
    QUALIFY state <> 'idle'
)"""

LOCK_USAGE_PROFILE = f"""
WITH RECURSIVE {_LOCK_INTERVALS_CTE},
stays AS (
    SELECT *, max(ends) OVER (PARTITION BY resource_id, is_wait ORDER BY begins
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM spells
)
SELECT resource_id, count(*) FILTER (NOT is_wait) AS holds,
       (sum(if(is_wait, 0, ends - begins)) // 1000000)::BIGINT AS hold_seconds,
       count(*) FILTER (NOT is_wait AND ended_by IS NULL) AS open_holds,
       quantile_disc(ends - begins, 0.5) FILTER (ended_by = 'RELEASE') // 1000000
           AS median_hold_seconds,
       (sum(if(is_wait, 0, greatest(ends - greatest(begins, covered), 0))) // 1000000)::BIGINT
           AS busy_seconds,
       count(*) FILTER (is_wait) AS waits,
       (sum(if(is_wait, ends - begins, 0)) // 1000000)::BIGINT AS wait_seconds,
       count(*) FILTER (ended_by = 'TIMEOUT') AS timeouts
FROM stays GROUP BY resource_id
"""

WAIT_TIME_BLAME = f"""
WITH RECURSIVE {_LOCK_INTERVALS_CTE},
direct(waiter, holder, begins, ends) AS (
    SELECT w.process_id, h.process_id, greatest(w.begins, h.begins), least(w.ends, h.ends)
    FROM spells w JOIN spells h USING (resource_id)
    WHERE w.is_wait AND NOT h.is_wait AND greatest(w.begins, h.begins) < least(w.ends, h.ends)
),
behind(waiter, holder, begins, ends) AS (
    FROM direct
    UNION
    SELECT b.waiter, d.holder, greatest(b.begins, d.begins), least(b.ends, d.ends)
    FROM behind b JOIN direct d ON d.waiter = b.holder
    WHERE d.holder <> b.waiter AND greatest(b.begins, d.begins) < least(b.ends, d.ends)
),
charges AS (
    SELECT 'direct' AS account, * FROM direct
    UNION ALL
    SELECT 'total', * FROM behind
    UNION ALL
    SELECT 'waiting', waiter, holder, greatest(b.begins, w.begins), least(b.ends, w.ends)
    FROM behind b JOIN spells w ON w.process_id = holder
    WHERE is_wait AND greatest(b.begins, w.begins) < least(b.ends, w.ends)
),
times AS (
    SELECT account, holder, greatest(0, ends - greatest(begins, max(ends) OVER (
        PARTITION BY account, waiter, holder ORDER BY begins
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS time
    FROM charges
)
SELECT holder AS process_id,
       (sum(if(account = 'direct', time, 0)) // 1000000)::BIGINT AS direct_seconds,
       (sum(if(account = 'total', time, 0)) // 1000000)::BIGINT AS total_seconds,
       (sum(CASE account WHEN 'total' THEN time WHEN 'waiting' THEN -time END) // 1000000)::BIGINT
           AS root_seconds
FROM times GROUP BY holder
"""

TRACED_DEADLOCKS = f"""
WITH RECURSIVE {_LOCK_INTERVALS_CTE},
spans(src, dst, begins, ends) AS (
    SELECT if(is_wait, process_id, resource_id), if(is_wait, resource_id, process_id),
           started_at, ended_at
    FROM spells
),
{CONCURRENT_CYCLES_SQL}
"""
