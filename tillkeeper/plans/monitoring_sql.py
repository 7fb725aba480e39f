"""DuckDB SQL equivalents of the `monitoring` plans."""

from tillkeeper.plans.shared_sql import percent

USER_QUERIES = "SELECT DISTINCT * FROM query_log WHERE is_user_process"

LAYOUT_KEY = "schema_name, table_name, layout_name"

_LAYOUT_ACCESSES = """
    SELECT start_time, unnest(accesses, recursive := true)
    FROM (SELECT DISTINCT * FROM query_log) WHERE database_name = 'shop_main'"""

_SUBJECT = "concat(schema_name, '.', table_name, '.', layout_name)"


def files_in_key_order(partition_by: str, condition: str) -> str:
    """Build SQL for sorted-layout files matching `condition`, with position and overlap flag."""
    return f"""
    SELECT *, row_number() OVER w AS position,
           coalesce(min_key < max(max_key) OVER (
               w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS overlapping
    FROM layout_files
    WHERE layout_type IN ('CLUSTERED', 'NONCLUSTERED') AND {condition}
      AND min_key IS NOT NULL AND max_key IS NOT NULL
    WINDOW w AS (PARTITION BY {partition_by} ORDER BY min_key, max_key, file_path, file_id)"""


LONG_RUNNING_QUERIES = f"""
SELECT query_id, session_id, query_status, command_type, cpu_ms / 1000 AS cpu_seconds,
       elapsed_ms / 1000 AS elapsed_seconds, logical_reads, page_writes, database_name, login_name,
       host_name,
       CASE WHEN start_offset < 0 OR start_offset IS NULL OR end_offset IS NULL THEN NULL
            WHEN end_offset = -1 THEN substr(sql_text, start_offset // 2 + 1)
            WHEN end_offset < start_offset THEN ''
            ELSE substr(sql_text, start_offset // 2 + 1, (end_offset - start_offset) // 2 + 1)
       END AS query_text,
       query_plan
FROM ({USER_QUERIES}) WHERE sql_text IS NOT NULL AND elapsed_ms > 30000
ORDER BY elapsed_ms DESC, query_id
"""

SLOW_QUERY_SHAPES = rf"""
SELECT trim(lower(sql_text)
            .regexp_replace('''[^'']*''', '?', 'g')
            .regexp_replace('[0-9]+', '?', 'g')
            .regexp_replace('[ \t\r\n]+', ' ', 'g')
            .regexp_replace('\?([, ]*\?)+', '?', 'g'), ' ') AS shape,
       count(*) AS executions, count(*) FILTER (elapsed_ms > 30000) AS slow_executions,
       sum(elapsed_ms)::BIGINT AS total_elapsed_ms, sum(cpu_ms)::BIGINT AS total_cpu_ms,
       sum(logical_reads)::BIGINT AS total_logical_reads, max(elapsed_ms) AS max_elapsed_ms,
       first(query_id ORDER BY elapsed_ms DESC, query_id) AS slowest_query_id
FROM ({USER_QUERIES}) WHERE sql_text IS NOT NULL
GROUP BY 1 ORDER BY total_elapsed_ms DESC, slowest_query_id
"""

PEAK_QUERY_CONCURRENCY = f"""
WITH runs AS (
    SELECT query_id, date_trunc('millisecond', start_time) AS began,
           began + to_milliseconds(elapsed_ms) AS ended
    FROM ({USER_QUERIES}) WHERE elapsed_ms > 0),
pieces AS (
    SELECT query_id, hour_start, greatest(began, hour_start) AS since,
           least(ended, hour_start + INTERVAL 1 HOUR) AS until
    FROM runs, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) h(hour_start))
SELECT hour_start, count(*) AS running_queries, max(running) AS peak_concurrency,
       sum(date_diff('millisecond', since, until))::BIGINT AS busy_ms
FROM (SELECT *, (SELECT count(*) FROM pieces o
                 WHERE o.hour_start = p.hour_start AND o.since <= p.since AND p.since < o.until)
                AS running
      FROM pieces p)
GROUP BY hour_start
"""

QUIETEST_UPKEEP_HOURS = f"""
SELECT d::INT AS iso_weekday, h::INT AS hour_of_day,
       coalesce(sum(running_queries), 0)::BIGINT AS running_queries,
       coalesce(max(peak_concurrency), 0) AS peak_concurrency,
       coalesce(sum(busy_ms), 0)::BIGINT AS busy_ms
FROM (SELECT range // 24 + 1 AS d, range % 24 AS h FROM range(168))
LEFT JOIN ({PEAK_QUERY_CONCURRENCY}) ON isodow(hour_start) = d AND hour(hour_start) = h
GROUP BY 1, 2 ORDER BY 5, 1, 2
"""

BLOCKING_CHAINS = """
WITH RECURSIVE queries AS (SELECT DISTINCT query_id, blocked_by, login_name FROM query_log),
waits AS (SELECT query_id, blocked_by FROM queries WHERE blocked_by IS NOT NULL),
traced AS (
    SELECT query_id, blocked_by AS head, 1 AS depth FROM waits
    WHERE blocked_by NOT IN (SELECT query_id FROM waits)
    UNION ALL
    SELECT w.query_id, head, depth + 1 FROM waits w JOIN traced t ON w.blocked_by = t.query_id)
SELECT w.query_id, head AS head_query_id, depth, login_name AS head_login,
       head IS NULL AS in_deadlock
FROM waits w LEFT JOIN traced USING (query_id) LEFT JOIN queries q ON q.query_id = head
"""

HEAD_BLOCKERS = f"""
SELECT head_query_id, head_login, count(*) AS blocked_queries, max(depth) AS longest_chain,
       sum(elapsed_ms)::BIGINT AS blocked_elapsed_ms
FROM ({BLOCKING_CHAINS}) JOIN (SELECT DISTINCT query_id, elapsed_ms FROM query_log) USING (query_id)
WHERE NOT in_deadlock GROUP BY ALL ORDER BY blocked_elapsed_ms DESC, head_query_id
"""

STORAGE_USAGE = """
SELECT * FROM (
    SELECT 'file' AS row_kind, file_id, file_name, file_path, file_type, 1 AS file_count,
           size_pages * 8 / 1024 AS size_mb, used_pages * 8 / 1024 AS used_mb
    FROM layout_files
    UNION ALL
    SELECT 'total', NULL, NULL, NULL, NULL, count(*), coalesce(sum(size_pages * 8 / 1024), 0),
           coalesce(sum(used_pages * 8 / 1024), 0)
    FROM layout_files)
ORDER BY row_kind DESC, file_type <> 'ROWS', file_name, file_id
"""

LAYOUT_FRAGMENTATION = f"""
SELECT {LAYOUT_KEY}, {percent("overlapping", "file_count", 5)} AS fragmentation_pct, file_count,
       record_count,
       if(overlapping / file_count >= 0.3, 'REBUILD (ONLINE = ON)', 'REORGANIZE')
           AS recommended_action
FROM (SELECT {LAYOUT_KEY}, count(*) FILTER (overlapping) AS overlapping, count(*) AS file_count,
             sum(record_count)::BIGINT AS record_count
      FROM ({files_in_key_order(LAYOUT_KEY, "NOT is_disabled")}) GROUP BY ALL)
WHERE 10 * overlapping > file_count AND file_count > 8
ORDER BY overlapping / file_count DESC, schema_name NULLS FIRST, table_name NULLS FIRST,
         layout_name NULLS FIRST
"""

LAYOUT_USAGE = f"""
SELECT * FROM (SELECT DISTINCT {LAYOUT_KEY}, layout_type FROM layout_files)
LEFT JOIN (SELECT {LAYOUT_KEY}, count(*) FILTER (access_kind = 'seek') AS user_seeks,
                  count(*) FILTER (access_kind = 'scan') AS user_scans,
                  count(*) FILTER (access_kind = 'lookup') AS user_lookups,
                  count(*) FILTER (access_kind = 'update') AS user_updates,
                  max(start_time) FILTER (access_kind = 'seek') AS last_user_seek,
                  max(start_time) FILTER (access_kind = 'scan') AS last_user_scan
           FROM ({_LAYOUT_ACCESSES}) GROUP BY ALL) USING ({LAYOUT_KEY})
WHERE layout_name IN ('IX_SalesOrderHeader_OrderDate_TotalDue', 'IX_Product_Name_ListPrice',
                      'IX_SalesOrderHeader_SalesPersonID_OrderDate',
                      'IX_SalesOrderHeader_CustomerID')
ORDER BY ALL NULLS FIRST
"""

UNUSED_LAYOUTS = f"""
SELECT {LAYOUT_KEY}, count(*) FILTER (access_kind = 'update') AS user_updates, file_count, size_mb
FROM (SELECT {LAYOUT_KEY}, count(*) AS file_count, sum(size_pages * 8 / 1024) AS size_mb
      FROM layout_files WHERE layout_type = 'NONCLUSTERED' GROUP BY ALL)
LEFT JOIN ({_LAYOUT_ACCESSES}) USING ({LAYOUT_KEY})
GROUP BY ALL HAVING count(*) FILTER (access_kind IN ('seek', 'scan', 'lookup')) = 0
ORDER BY size_mb DESC, schema_name NULLS FIRST, table_name NULLS FIRST, layout_name NULLS FIRST
"""

PERFORMANCE_DASHBOARD = f"""
SELECT 'long_running' AS section, query_id::VARCHAR AS subject, 'elapsed_seconds' AS metric,
       elapsed_ms / 1000 AS metric_value
FROM ({USER_QUERIES}) WHERE sql_text IS NOT NULL AND elapsed_ms > 10000
UNION ALL
SELECT 'size', file_type, 'size_mb', sum(size_pages * 8 / 1024) FROM layout_files GROUP BY file_type
UNION ALL
SELECT 'size', file_type, 'used_mb', sum(coalesce(used_pages, 0) * 8 / 1024)
FROM layout_files GROUP BY file_type
UNION ALL
SELECT 'fragmentation', {_SUBJECT}, 'fragmentation_pct',
       100 * count(*) FILTER (overlapping) / count(*) AS pct
FROM ({files_in_key_order(_SUBJECT, "NOT is_disabled")})
GROUP BY 2 HAVING pct > 10 AND count(*) > 8
"""

REDUNDANT_LAYOUTS = f"""
WITH layouts AS (
    SELECT *, [lower(c) FOR c IN coalesce(key_columns, []) IF c IS NOT NULL] AS ks,
           [lower(c) FOR c IN coalesce(extra_columns, []) IF c IS NOT NULL] AS xs
    FROM layout_definitions),
covering AS (
    SELECT a.layout_id AS one, b.layout_id AS other
    FROM layouts a JOIN layouts b USING (schema_name, table_name)
    WHERE a.layout_id <> b.layout_id AND NOT a.is_disabled AND a.ks[:len(b.ks)] = b.ks
      AND (a.layout_type = 'CLUSTERED' OR list_has_all(a.ks || a.xs, b.xs))),
covered AS (
    SELECT other FROM covering c
    WHERE one < other OR NOT EXISTS (FROM covering r WHERE r.one = c.other AND r.other = c.one)),
judged AS (
    SELECT layout_id, {LAYOUT_KEY},
           CASE WHEN EXISTS (
                    FROM layouts c
                    WHERE c.schema_name = l.schema_name AND c.table_name = l.table_name
                      AND c.layout_type = 'CLUSTERED' AND NOT c.is_disabled AND len(c.ks) > 0
                      AND l.ks[:len(c.ks)] = c.ks) THEN 'clustered_key'
                WHEN layout_id IN (FROM covered) THEN 'covered' END AS reason
    FROM layouts l WHERE layout_type = 'NONCLUSTERED' AND len(ks) > 0),
sizes AS (SELECT {LAYOUT_KEY}, sum(size_pages) AS pages FROM layout_files GROUP BY ALL),
uses AS (
    SELECT {LAYOUT_KEY}, count(*) FILTER (access_kind IN ('seek', 'scan', 'lookup')) AS n_reads,
           count(*) FILTER (access_kind = 'update') AS n_updates
    FROM (SELECT unnest(accesses, recursive := true)
          FROM (SELECT DISTINCT * FROM query_log WHERE database_name = 'shop_main'))
    GROUP BY ALL)
SELECT layout_id, {LAYOUT_KEY}, reason, (coalesce(pages, 0) * 8 / 1024)::DOUBLE AS size_mb,
       coalesce(n_reads, 0) AS user_reads, coalesce(n_updates, 0) AS user_updates
FROM judged LEFT JOIN sizes USING ({LAYOUT_KEY}) LEFT JOIN uses USING ({LAYOUT_KEY})
WHERE reason IS NOT NULL
"""
