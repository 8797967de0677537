"""Common table expressions shared by the DuckDB reference queries.

They implement the definitions directly and are not optimized for performance.
"""

# ``locks``: deduplicated WAIT and HOLD events. ``dated``: locks with a non-null timestamp.
# ``arcs``: locks as directed edges.
LOCKS_CTE = """
locks AS (
    SELECT DISTINCT event_id, ts, upper(level) = 'WAIT' AS is_wait, process_id, resource_id,
           received_at
    FROM lock_events
    WHERE upper(level) IN ('WAIT', 'HOLD') AND process_id IS NOT NULL AND resource_id IS NOT NULL
),
dated AS (SELECT * FROM locks WHERE ts IS NOT NULL),
arcs AS (
    SELECT *, if(is_wait, process_id, resource_id) AS src,
              if(is_wait, resource_id, process_id) AS dst
    FROM locks
)"""

# ``next_arcs``: edges from the next batch.
NEXT_ARCS_CTE = """
next_arcs AS (
    SELECT if(upper(level) = 'WAIT', process_id, resource_id) AS src,
           if(upper(level) = 'WAIT', resource_id, process_id) AS dst, ts
    FROM lock_events_next
    WHERE upper(level) IN ('WAIT', 'HOLD') AND process_id IS NOT NULL AND resource_id IS NOT NULL
)"""

# ``tokenized``: log lines with their token array ``t``. ``arcs``: edges parsed from those lines.
LOG_LINES_CTE = r"""
tokenized AS (
    SELECT *, regexp_extract_all(line, '[^\t-\r\x1c-\x1f\x85\pZ]+') AS t FROM lock_log
),
arcs AS (
    SELECT line_id, log_file, line, t[1] || ' ' || t[2] AS ts,
           if(upper(t[3]) = 'WAIT', t[4], t[5]) AS src, if(upper(t[3]) = 'WAIT', t[5], t[4]) AS dst
    FROM tokenized WHERE len(t) >= 5 AND upper(t[3]) IN ('WAIT', 'HOLD')
)"""

_EDGES_CTE = """
edges AS (SELECT 0 AS scope, src, dst, min(ts) AS first_seen FROM arcs GROUP BY src, dst),
vertices AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)"""

EVENT_GRAPH_CTE = f"{LOCKS_CTE},{_EDGES_CTE}"
LOG_GRAPH_CTE = f"{LOG_LINES_CTE},{_EDGES_CTE}"


def build_cycles_cte(edges: str) -> str:
    """Build ``cycles`` and ``links`` (cycle edges) CTEs from a ``(scope, src, dst)`` table."""
    return f"""
walks(scope, head, nodes) AS (
    SELECT scope, dst, [src, dst] FROM {edges} WHERE src < dst
    UNION ALL
    SELECT w.scope, dst, list_append(nodes, dst)
    FROM walks w JOIN {edges} e ON e.scope = w.scope AND src = head
    WHERE dst > nodes[1] AND NOT list_contains(nodes, dst) AND len(nodes) < 25
),
cycles AS (
    SELECT w.scope, nodes, array_to_string(nodes, ' ') AS cycle, len(nodes) AS cycle_len
    FROM walks w JOIN {edges} e ON e.scope = w.scope AND src = head AND dst = nodes[1]
),
links AS (
    SELECT *, nodes[pos] AS src, nodes[pos % cycle_len + 1] AS dst
    FROM (SELECT *, unnest(range(1, cycle_len + 1)) AS pos FROM cycles)
)"""


# ``formed``: each cycle's formation time, the latest ``first_seen`` among its edges.
_FORMED_CTE = """
formed AS (
    SELECT cycle, max(first_seen) AS formed_at FROM links JOIN edges USING (src, dst) GROUP BY cycle
)"""

EVENT_CYCLES_CTE = f"{EVENT_GRAPH_CTE},{build_cycles_cte('edges')},{_FORMED_CTE}"
LOG_CYCLES_CTE = f"{LOG_GRAPH_CTE},{build_cycles_cte('edges')},{_FORMED_CTE}"

# Intervals when all edges of a cycle are active, given ``spans(src, dst, begins, ends)``.
# A null end time means the interval is open-ended.
CONCURRENT_CYCLES_SQL = f"""
lasting AS (
    SELECT DISTINCT src, dst, begins, coalesce(ends, 'infinity') AS ends FROM spans
    WHERE begins IS DISTINCT FROM ends
),
breaks AS (
    SELECT *, coalesce(begins > max(ends) OVER (
        PARTITION BY src, dst ORDER BY begins, ends ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS is_new
    FROM lasting
),
runs AS (
    SELECT src, dst, min(begins) AS begins, max(ends) AS ends
    FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY src, dst ORDER BY begins, ends) AS run
          FROM breaks)
    GROUP BY src, dst, run
),
edges AS (SELECT DISTINCT 0 AS scope, src, dst FROM runs),
{build_cycles_cte("edges")},
lives AS (FROM links JOIN runs USING (src, dst))
SELECT cycle, cycle_len, started_at, nullif(min(ends), 'infinity') AS ended_at
FROM (SELECT DISTINCT cycle, begins AS started_at FROM lives) JOIN lives USING (cycle)
WHERE begins <= started_at AND started_at < ends
GROUP BY 1, 2, 3 HAVING count(*) = cycle_len"""

# ``hotspots``: the top five resources by waiter count and processes by awaited resource count.
HOTSPOTS_CTE = """
hotspots AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY degree DESC, node) AS pos
    FROM (
        SELECT 'resource' AS kind, dst AS node, count(*) AS degree
        FROM edges WHERE dst LIKE 'R%' GROUP BY dst
        UNION ALL
        SELECT 'process', src, count(*) FROM edges WHERE src LIKE 'P%' GROUP BY src
    )
    QUALIFY pos <= 5
)"""
