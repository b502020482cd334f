WITH activity AS (
    SELECT 'relay_connections' AS table_name, conn_id AS id, request_id AS parent_id,
           opened_at AS time, app_id, row_number() OVER (PARTITION BY t) AS copy_no
    FROM relay_connections t
    UNION ALL SELECT 'sql_statements', NULL, request_id, submitted_at, app_id,
           row_number() OVER (PARTITION BY t) FROM sql_statements t
    UNION ALL SELECT 'relay_chunks', NULL, conn_id, read_at, app_id,
           row_number() OVER (PARTITION BY t) FROM relay_chunks t
    UNION ALL SELECT 'relay_pings', NULL, conn_id, sent_at, NULL,
           row_number() OVER (PARTITION BY t) FROM relay_pings t
),
of_sessions AS (
    SELECT table_name, id, time,
           CASE WHEN copy_no > 1 THEN 'copy' WHEN request_id IS NULL THEN 'orphan'
                WHEN time < requested_at THEN 'too_early' WHEN time > stopped_at THEN 'too_late'
                WHEN a.app_id <> p.app_id THEN 'wrong_app' ELSE 'ok' END AS verdict
    FROM activity a LEFT JOIN session_requests p ON parent_id = request_id
    WHERE table_name IN ('relay_connections', 'sql_statements')
),
of_connections AS (
    SELECT table_name, id, time,
           CASE WHEN copy_no > 1 THEN 'copy' WHEN conn_id IS NULL THEN 'orphan'
                WHEN conn_id IN (SELECT id FROM of_sessions WHERE verdict <> 'ok') THEN 'bad_parent'
                WHEN time < opened_at THEN 'too_early' WHEN time > closed_at THEN 'too_late'
                WHEN a.app_id <> p.app_id THEN 'wrong_app' ELSE 'ok' END AS verdict
    FROM activity a LEFT JOIN relay_connections p ON parent_id = conn_id
    WHERE table_name IN ('relay_chunks', 'relay_pings')
)
SELECT table_name, time::DATE AS activity_day, verdict, count(*) AS n_rows
FROM (FROM of_sessions UNION ALL FROM of_connections)
GROUP BY ALL
