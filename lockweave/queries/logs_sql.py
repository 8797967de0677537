"""DuckDB reference queries for :mod:`lockweave.queries.logs`."""

from lockweave.queries.inputs_sql import (
    HOTSPOTS_CTE,
    LOG_CYCLES_CTE,
    LOG_GRAPH_CTE,
    LOG_LINES_CTE,
    build_cycles_cte,
)

DEADLOCK_REPORT = f"""
WITH RECURSIVE {LOG_CYCLES_CTE}, {HOTSPOTS_CTE},
caught AS (SELECT DISTINCT src FROM links WHERE src LIKE 'P%'),
timeline AS (SELECT split_part(formed_at, ' ', 1) AS day, count(*) AS n FROM formed GROUP BY 1),
report(section, pos, line) AS (
    SELECT 1, 1, count(*)::VARCHAR FROM vertices WHERE node LIKE 'P%'
    UNION ALL SELECT 2, 1, count(*)::VARCHAR FROM vertices WHERE node LIKE 'R%'
    UNION ALL SELECT 3, 1, count(*)::VARCHAR FROM edges
    UNION ALL SELECT 5, 1, count(*)::VARCHAR FROM cycles
    UNION ALL SELECT 6, row_number() OVER (ORDER BY cycle_len, nodes), cycle FROM cycles
    UNION ALL SELECT 7, 1, count(*)::VARCHAR FROM caught
    UNION ALL SELECT 8, row_number() OVER (ORDER BY src), src FROM caught
    UNION ALL SELECT 9, row_number() OVER (ORDER BY day), day || ' ' || n FROM timeline
    UNION ALL
    SELECT 10, row_number() OVER (ORDER BY kind DESC, pos), node || ' ' || degree FROM hotspots
)
SELECT section::BIGINT AS section, pos, line FROM report
"""

LOG_INGEST = f"""
WITH {LOG_LINES_CTE}
SELECT log_file, t[1] || ' ' || t[2] AS ts, t[3] AS level, t[4] AS process_id, t[5] AS resource_id
FROM tokenized WHERE len(t) >= 5
"""

GRAPH_BUILD = f"WITH {LOG_GRAPH_CTE} SELECT src, dst, first_seen FROM edges"

LOG_COMPACTION = f"""
WITH {LOG_LINES_CTE}
SELECT line_id, log_file, line FROM arcs
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY ts, line_id) = 1
"""

LOG_FORMAT_AUDIT = f"""
WITH {LOG_LINES_CTE}
SELECT log_file,
       CASE WHEN len(t) = 0 THEN 'blank'
            WHEN len(t) < 5 THEN 'short'
            WHEN upper(t[3]) NOT IN ('WAIT', 'HOLD') THEN 'bad_level'
            WHEN NOT regexp_full_match(t[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 OR t[1] LIKE '0000%' OR try_cast(t[1] AS DATE) IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(t[2], '[0-2][0-9]:[0-5][0-9]:[0-5][0-9]') OR t[2] >= '24'
                 THEN 'bad_time'
            WHEN t[4] NOT LIKE 'P%' OR t[5] NOT LIKE 'R%' THEN 'bad_id'
            WHEN len(t) > 5 THEN 'extra_tokens'
            ELSE 'ok' END AS verdict,
       count(*) AS lines, min(line_id) AS first_line_id
FROM tokenized GROUP BY 1, 2
"""

PER_LOG_SUMMARY = f"""
WITH RECURSIVE {LOG_LINES_CTE},
own AS (SELECT DISTINCT log_file AS scope, src, dst FROM arcs),
ends AS (SELECT scope, src AS node FROM own UNION SELECT scope, dst FROM own),
{build_cycles_cte("own")}
SELECT log_file,
       (SELECT count(*) FROM ends WHERE scope = log_file AND node LIKE 'P%') AS processes,
       (SELECT count(*) FROM ends WHERE scope = log_file AND node LIKE 'R%') AS resources,
       (SELECT count(*) FROM own WHERE scope = log_file) AS edges,
       (SELECT count(*) FROM cycles WHERE scope = log_file) AS cycles,
       (SELECT count(DISTINCT src) FROM links WHERE scope = log_file AND src LIKE 'P%')
           AS deadlocked_processes
FROM (SELECT DISTINCT log_file FROM lock_log)
"""

DEADLOCK_LOG_EVIDENCE = f"""
WITH RECURSIVE {LOG_CYCLES_CTE}
SELECT cycle, pos, src, dst, ts AS first_seen, line_id, log_file
FROM links JOIN arcs USING (src, dst)
QUALIFY row_number() OVER (PARTITION BY cycle, pos ORDER BY ts, line_id) = 1
"""

CROSS_LOG_DEADLOCKS = f"""
WITH RECURSIVE {LOG_CYCLES_CTE},
shown AS (
    SELECT cycle, cycle_len, log_file, count(DISTINCT pos) AS edges
    FROM links JOIN arcs USING (src, dst) GROUP BY 1, 2, 3
)
SELECT cycle, cycle_len, count(*) AS log_files FROM shown GROUP BY 1, 2
HAVING max(edges) < cycle_len
"""

RING_LOG_GENERATE = """
WITH steps AS (
    SELECT step, step + 5 * ((step - 1) // 10) AS n, unnest([1, 2, 3])::BIGINT AS pos
    FROM (SELECT row_number() OVER () AS step FROM lock_log)
)
SELECT step, pos,
       '2025-10-31 12:15:59  ' || if(pos = 1, 'WAIT', 'HOLD') || ' P' || n || '  R'
           || (n - [1, 0, 10][pos]) AS line
FROM steps WHERE pos < 3 OR step % 10 = 0
"""
