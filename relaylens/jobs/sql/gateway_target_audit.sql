SELECT request_id, v.app_id, v.cluster_id, v.account_id,
       CASE WHEN a.app_id IS NULL THEN 'unknown_app'
            WHEN v.cluster_id <> a.cluster_id THEN 'wrong_cluster'
            WHEN v.account_id <> c.account_id THEN 'wrong_account'
            WHEN requested_at < started_at THEN 'not_started'
            WHEN requested_at >= ended_at THEN 'already_ended'
            ELSE 'ok' END AS verdict
FROM (${validated_requests}) v
JOIN session_requests USING (request_id)
LEFT JOIN spark_apps a ON a.app_id = v.app_id
LEFT JOIN compute_clusters c ON c.cluster_id = a.cluster_id
WHERE status = 'ok'
