"""DuckDB SQL equivalents of the queries in :mod:`lockweave.queries.maintenance`."""

from lockweave.queries.inputs_sql import (
    EVENT_CYCLES_CTE,
    EVENT_GRAPH_CTE,
    NEXT_ARCS_CTE,
    build_cycles_cte,
)

# ``merged``: edges from both batches, left-joined to their state after the first batch.
_MERGED_CTE = f"""{EVENT_GRAPH_CTE}, {NEXT_ARCS_CTE},
merged AS (
    SELECT 0 AS scope, src, dst, min(ts) AS first_seen, min(edges.first_seen) AS previous,
           count(edges.src) > 0 AS stored
    FROM (SELECT src, dst, ts FROM arcs UNION ALL FROM next_arcs)
    LEFT JOIN edges USING (src, dst) GROUP BY src, dst
)"""

EVENT_BATCH_MERGE = """
SELECT *, 'stored' AS origin FROM lock_events
UNION
SELECT *, 'inserted' FROM lock_events_next ANTI JOIN lock_events USING (event_id)
"""

GRAPH_BATCH_MERGE = f"""
WITH {_MERGED_CTE}
SELECT src, dst, first_seen,
       CASE WHEN NOT stored THEN 'inserted' WHEN first_seen IS DISTINCT FROM previous THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged
"""

DEADLOCK_REGISTRY_UPDATE = f"""
WITH RECURSIVE {_MERGED_CTE}, {build_cycles_cte("merged")}
SELECT cycle, max(first_seen) AS formed_at,
       if(bool_and(stored), max(previous), NULL) AS previous_formed_at,
       CASE WHEN NOT bool_and(stored) THEN 'new'
            WHEN max(first_seen) IS DISTINCT FROM max(previous) THEN 'redated'
            ELSE 'unchanged' END AS change
FROM links JOIN merged USING (src, dst) GROUP BY cycle
"""

CYCLE_SEARCH_RESUME = f"""
WITH RECURSIVE {EVENT_CYCLES_CTE}
SELECT cycle, cycle_len, if(cycle_len <= 8, 1, 2)::BIGINT AS found_in_run FROM cycles
"""
