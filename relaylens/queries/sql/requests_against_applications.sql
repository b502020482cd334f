SELECT request_id, coalesce(r.app_id, a.app_id) AS app_id,
       CASE WHEN request_id IS NULL THEN 'app_only' WHEN a.app_id IS NULL THEN 'request_only'
            ELSE 'both' END AS side,
       r.cluster_id AS requested_cluster, a.cluster_id AS actual_cluster
FROM session_requests r FULL JOIN spark_apps a ON r.app_id = a.app_id
