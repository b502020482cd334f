WITH connected AS (
    SELECT request_id, min(opened_at) AS opened_at FROM relay_connections
    WHERE outcome IS DISTINCT FROM 'refused' GROUP BY ALL
),
later AS (
    SELECT request_id, status FROM sql_statements JOIN connected USING (request_id)
    WHERE submitted_at >= opened_at
),
stages AS (
    SELECT requested_at, stopped_at,
           request_id IN (SELECT request_id FROM connected) AS connected,
           request_id IN (SELECT request_id FROM later) AS queried,
           request_id IN (SELECT request_id FROM later WHERE status = 'ok') AS succeeded
    FROM session_requests
)
SELECT requested_at::DATE AS request_day, count(*) AS n_requested,
       count(*) FILTER (connected) AS n_connected, count(*) FILTER (queried) AS n_queried,
       count(*) FILTER (succeeded) AS n_succeeded,
       count(stopped_at) FILTER (succeeded) AS n_stopped
FROM stages
GROUP BY ALL
