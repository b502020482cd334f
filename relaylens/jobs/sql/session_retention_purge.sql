WITH of_connections AS (
    SELECT 'relay_chunks' AS table_name, conn_id, read_at AS time FROM relay_chunks
    UNION ALL SELECT 'relay_pings', conn_id, sent_at FROM relay_pings
    UNION ALL SELECT 'payloads', conn_id, NULL FROM payloads
),
history AS (
    SELECT table_name, request_id, time
    FROM of_connections LEFT JOIN relay_connections USING (conn_id)
    UNION ALL SELECT 'sql_statements', request_id, submitted_at FROM sql_statements
    UNION ALL SELECT 'relay_connections', request_id, greatest(opened_at, closed_at)
              FROM relay_connections
    UNION ALL SELECT 'session_requests', request_id, greatest(requested_at, stopped_at)
              FROM session_requests
),
judged AS (
    SELECT table_name, requested_at::DATE AS session_day,
           requested_at IS NOT NULL
           AND max(time) OVER (PARTITION BY request_id) < TIMESTAMP '2025-03-11 12:30:00' AS expired
    FROM history LEFT JOIN session_requests USING (request_id)
)
SELECT table_name, session_day, count(*) FILTER (NOT expired) AS n_kept,
       count(*) FILTER (expired) AS n_removed
FROM judged
GROUP BY ALL
