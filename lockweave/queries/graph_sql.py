"""DuckDB reference queries for :mod:`lockweave.queries.graph`."""

from lockweave.queries.inputs_sql import EVENT_GRAPH_CTE, HOTSPOTS_CTE, LOCKS_CTE

EVENT_EDGES = """
SELECT event_id, if(upper(level) = 'WAIT', process_id, resource_id) AS src,
       if(upper(level) = 'WAIT', resource_id, process_id) AS dst, ts
FROM lock_events
WHERE upper(level) IN ('WAIT', 'HOLD') AND process_id IS NOT NULL AND resource_id IS NOT NULL
"""

GRAPH_NODES = f"""
WITH {EVENT_GRAPH_CTE}
SELECT node, CASE WHEN node LIKE 'P%' THEN 'process' WHEN node LIKE 'R%' THEN 'resource'
                  ELSE 'other' END AS kind
FROM vertices
"""

GRAPH_SUMMARY = f"""
WITH {EVENT_GRAPH_CTE}
SELECT count(*) FILTER (node LIKE 'P%') AS num_processes,
       count(*) FILTER (node LIKE 'R%') AS num_resources,
       (SELECT count(*) FROM edges) AS num_edges
FROM vertices
"""

EDGE_FIRST_SEEN = f"WITH {EVENT_GRAPH_CTE} SELECT src, dst, first_seen FROM edges"

NODE_DEGREES = f"""
WITH {EVENT_GRAPH_CTE}
SELECT dst AS node, 'in' AS direction, count(*) AS degree FROM edges GROUP BY dst
UNION ALL
SELECT src, 'out', count(*) FROM edges GROUP BY src
"""

ADJACENCY_LISTS = f"""
WITH {EVENT_GRAPH_CTE}
SELECT src, string_agg(dst, ' ' ORDER BY dst) AS neighbors, count(*) AS neighbor_count
FROM edges GROUP BY src
"""

TOP_RESOURCES = f"""
WITH {EVENT_GRAPH_CTE}, {HOTSPOTS_CTE}
SELECT pos, node AS resource_id, degree FROM hotspots WHERE kind = 'resource'
"""

TOP_PROCESSES = f"""
WITH {EVENT_GRAPH_CTE}, {HOTSPOTS_CTE}
SELECT pos, node AS process_id, degree FROM hotspots WHERE kind = 'process'
"""

DAILY_HOTSPOTS = f"""
WITH {LOCKS_CTE},
daily AS (SELECT DISTINCT ts::DATE AS day, src, dst FROM arcs WHERE ts IS NOT NULL),
degrees AS (
    SELECT day, 'resource' AS kind, dst AS node, count(*) AS degree
    FROM daily WHERE dst LIKE 'R%' GROUP BY day, dst
    UNION ALL
    SELECT day, 'process', src, count(*) FROM daily WHERE src LIKE 'P%' GROUP BY day, src
)
SELECT day, kind, row_number() OVER (PARTITION BY day, kind ORDER BY degree DESC, node) AS pos,
       node, degree
FROM degrees QUALIFY pos <= 5
"""

GRAPH_GROWTH_DAILY = f"""
WITH {EVENT_GRAPH_CTE},
births AS (
    SELECT node, min(first_seen)::DATE AS day
    FROM (SELECT unnest([src, dst]) AS node, first_seen FROM edges) GROUP BY node
    UNION ALL
    SELECT NULL, first_seen::DATE FROM edges
),
daily AS (
    SELECT day, count(*) FILTER (node IS NULL) AS new_edges,
           count(*) FILTER (node LIKE 'P%') AS new_processes,
           count(*) FILTER (node LIKE 'R%') AS new_resources
    FROM births WHERE day IS NOT NULL GROUP BY day
)
SELECT *, (sum(new_edges) OVER so_far)::BIGINT AS total_edges,
       (sum(new_processes) OVER so_far)::BIGINT AS total_processes,
       (sum(new_resources) OVER so_far)::BIGINT AS total_resources
FROM daily WINDOW so_far AS (ORDER BY day)
"""

WAIT_FOR_GRAPH = f"""
WITH {LOCKS_CTE}, pairs AS (SELECT DISTINCT is_wait, process_id, resource_id FROM locks)
SELECT w.process_id AS waiter, h.process_id AS holder, count(*) AS resources,
       min(resource_id) AS first_resource
FROM pairs w JOIN pairs h USING (resource_id)
WHERE w.is_wait AND NOT h.is_wait AND w.process_id <> h.process_id
GROUP BY 1, 2
"""

SIMPLE_PATHS = f"""
WITH {EVENT_GRAPH_CTE},
chains AS (
    SELECT [a.src, b.src, c.src, d.src, d.dst] AS nodes
    FROM edges a JOIN edges b ON b.src = a.dst JOIN edges c ON c.src = b.dst
    JOIN edges d ON d.src = c.dst
)
SELECT array_to_string(nodes, ' ') AS path, nodes[1] AS src, nodes[5] AS dst
FROM chains WHERE len(list_distinct(nodes)) = 5
"""

SHORTEST_PATH_PER_PAIR = """
SELECT nodes[1] AS src, nodes[-1] AS dst, array_to_string(nodes, ' ') AS path,
       len(nodes) AS path_len
FROM probe_paths WHERE len(nodes) >= 2 AND list_count(nodes) = len(nodes)
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY len(nodes), nodes) = 1
"""
