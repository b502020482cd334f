SELECT home_id, cluster_id, count(*) AS n_copies
FROM (SELECT home_id, cluster_id FROM session_requests WHERE requested_at < '2025-03-10'
      INTERSECT ALL
      SELECT home_id, cluster_id FROM session_requests WHERE requested_at >= '2025-03-10')
GROUP BY ALL
