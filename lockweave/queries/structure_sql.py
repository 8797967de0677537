"""DuckDB SQL equivalents of the queries in :mod:`lockweave.queries.structure`."""

from lockweave.queries.inputs_sql import (
    EVENT_CYCLES_CTE,
    EVENT_GRAPH_CTE,
    HOTSPOTS_CTE,
    build_cycles_cte,
)

# ``reach``: shortest-path distance from each node to every reachable node, including itself.
_REACH_CTE = """
reach(origin, target, distance) USING KEY (origin, target) AS (
    SELECT node, node, 0::BIGINT FROM vertices
    UNION ALL
    SELECT DISTINCT r.origin, dst, r.distance + 1
    FROM reach r JOIN edges ON src = r.target
    LEFT JOIN recurring.reach seen ON seen.origin = r.origin AND seen.target = dst
    WHERE seen.origin IS NULL
)"""

# ``members``: nodes in strongly connected components of size two or more.
_MEMBERS_CTE = f"""{_REACH_CTE},
members AS (
    SELECT a.origin AS node, min(a.target) AS group_id, count(*) AS group_size
    FROM reach a JOIN reach b ON a.origin = b.target AND a.target = b.origin
    GROUP BY a.origin HAVING count(*) > 1
)"""

DEADLOCK_GROUPS = f"""
WITH RECURSIVE {EVENT_GRAPH_CTE}, {_MEMBERS_CTE}
SELECT *, group_size = (SELECT count(*) FROM reach WHERE origin = node) AS is_knot FROM members
"""

_COLOUR_REFINEMENT_CTE = ",".join(f"""
colours_{depth + 1} AS (
    SELECT node, dense_rank() OVER (ORDER BY colour, successors, predecessors) AS colour
    FROM colours_{depth}
    JOIN (SELECT src AS node, list(colour ORDER BY colour) AS successors
          FROM inside JOIN colours_{depth} ON node = dst GROUP BY src) USING (node)
    JOIN (SELECT dst AS node, list(colour ORDER BY colour) AS predecessors
          FROM inside JOIN colours_{depth} ON node = src GROUP BY dst) USING (node)
)""" for depth in range(3))

DEADLOCK_SHAPES = f"""
WITH RECURSIVE {EVENT_GRAPH_CTE}, {_MEMBERS_CTE},
inside AS (
    SELECT src, dst FROM edges JOIN members a ON a.node = src JOIN members b ON b.node = dst
    WHERE a.group_id = b.group_id AND src <> dst
),
colours_0 AS (SELECT node, [node LIKE 'P%', node LIKE 'R%'] AS colour FROM members),
{_COLOUR_REFINEMENT_CTE},
shapes AS (
    SELECT group_id, count(*) AS nodes, list(colour ORDER BY colour) AS shape
    FROM members JOIN colours_3 USING (node) GROUP BY group_id
)
SELECT group_id, nodes, min(group_id) OVER alike AS shape_id, count(*) OVER alike AS shape_groups
FROM shapes WINDOW alike AS (PARTITION BY shape)
"""

DEADLOCK_BLAST_RADIUS = f"""
WITH RECURSIVE {EVENT_GRAPH_CTE}, {_MEMBERS_CTE}
SELECT target AS group_id,
       count(*) FILTER (origin LIKE 'P%' AND m.group_id = target) AS member_processes,
       count(*) FILTER (origin LIKE 'P%' AND m.group_id IS DISTINCT FROM target)
           AS blocked_processes
FROM reach LEFT JOIN members m ON node = origin
WHERE target IN (SELECT group_id FROM members) GROUP BY target
"""

CONTENTION_COMPONENTS = f"""
WITH RECURSIVE {EVENT_GRAPH_CTE},
ties AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
labels(node, component_id) USING KEY (node) AS (
    SELECT node, node FROM vertices
    UNION ALL
    SELECT dst, min(l.component_id)
    FROM labels l JOIN ties ON src = l.node JOIN recurring.labels known ON known.node = dst
    WHERE l.component_id < known.component_id GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
"""

BLOCKED_PROCESSES = f"""
WITH RECURSIVE {EVENT_CYCLES_CTE}, {_REACH_CTE}
SELECT origin AS process_id, distance, target AS blocked_at FROM reach
WHERE origin LIKE 'P%' AND origin NOT IN (SELECT src FROM links)
  AND target IN (SELECT src FROM links)
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY distance, target) = 1
"""

ROOT_BLOCKERS = f"""
WITH RECURSIVE {EVENT_GRAPH_CTE}, {_REACH_CTE}
SELECT target AS node, count(*) AS processes_behind, max(distance) AS max_distance FROM reach
WHERE origin LIKE 'P%' AND distance > 0 AND target NOT IN (SELECT src FROM edges WHERE src <> dst)
GROUP BY target
"""

UNBLOCK_ORDER = f"""
WITH RECURSIVE {EVENT_GRAPH_CTE}, {_MEMBERS_CTE},
free AS (
    SELECT node FROM vertices EXCEPT SELECT origin FROM reach JOIN members ON node = target
),
chains(node, wave) AS (
    SELECT node, 0::BIGINT FROM free
    UNION
    SELECT src, wave + 1 FROM chains c JOIN edges ON dst = c.node JOIN free f ON f.node = src
    WHERE src <> dst
)
SELECT node, max(wave) AS wave FROM vertices LEFT JOIN chains USING (node) GROUP BY node
"""

UNSAFE_REQUESTS = f"""
WITH RECURSIVE {EVENT_GRAPH_CTE}, {_REACH_CTE}
SELECT target AS process_id, origin AS resource_id, distance + 1 AS cycle_len
FROM reach ANTI JOIN edges ON src = target AND dst = origin
WHERE origin LIKE 'R%' AND target LIKE 'P%' AND distance BETWEEN 2 AND 24
"""

HOTSPOT_RELIEF_WHAT_IF = f"""
WITH RECURSIVE {EVENT_GRAPH_CTE}, {HOTSPOTS_CTE},
scenarios AS (SELECT unnest(range(6)) AS scope),
remaining AS (
    SELECT unnest(range(coalesce(pos, 6))) AS scope, src, dst
    FROM edges LEFT JOIN hotspots ON kind = 'resource' AND node = dst
),
{build_cycles_cte("remaining")},
stuck(scope, node) AS (
    SELECT scope, src FROM links
    UNION
    SELECT s.scope, src FROM stuck s JOIN remaining r ON r.scope = s.scope AND dst = node
)
SELECT scope AS relieved,
       (SELECT count(*) FROM remaining WHERE scope = s.scope) AS edges,
       (SELECT count(*) FROM cycles WHERE scope = s.scope) AS cycles,
       (SELECT count(DISTINCT src) FROM remaining WHERE scope = s.scope AND src LIKE 'P%')
           AS waiting_processes,
       (SELECT count(*) FROM stuck WHERE scope = s.scope AND node LIKE 'P%') AS stuck_processes
FROM scenarios s
"""
