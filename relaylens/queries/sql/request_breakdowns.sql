SELECT 'scheme' AS breakdown, scheme, NULL::VARCHAR AS host, NULL::BIGINT AS port,
       count(*) AS n_requests, count(DISTINCT home_id) AS n_homes
FROM session_requests GROUP BY scheme
UNION ALL
SELECT 'endpoint', NULL, host, port, count(*), count(DISTINCT home_id)
FROM session_requests GROUP BY host, port
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), count(DISTINCT home_id) FROM session_requests
