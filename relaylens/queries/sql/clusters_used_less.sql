WITH earlier AS (
    SELECT home_id, cluster_id FROM session_requests WHERE requested_at < '2025-03-10'
),
later AS (SELECT home_id, cluster_id FROM session_requests WHERE requested_at >= '2025-03-10')
SELECT home_id, cluster_id, count(*) FILTER (NOT in_set) AS n_copies, bool_or(in_set) AS gone
FROM (SELECT *, false AS in_set FROM (FROM earlier EXCEPT ALL FROM later)
      UNION ALL SELECT *, true FROM (FROM earlier EXCEPT FROM later))
GROUP BY ALL
