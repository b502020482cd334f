SELECT launch_id, count(request_id) AS n_requests, min(requested_at) AS first_requested_at
FROM relay_launches l
LEFT JOIN session_requests r ON l.home_id = r.home_id AND l.token IS NOT DISTINCT FROM r.token
GROUP BY ALL
