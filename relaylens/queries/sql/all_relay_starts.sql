SELECT 'session' AS origin, request_id AS start_id, home_id, requested_at AS started_at,
       bind_address AS address, app_id, NULL::VARCHAR AS url
FROM session_requests
UNION ALL
SELECT 'launch', launch_id, home_id, launched_at, listen_address, NULL, url FROM relay_launches
