SELECT c.cluster_id, app_id, executors::BIGINT AS executors, place
FROM compute_clusters c
LEFT JOIN LATERAL (
    SELECT app_id, executors, row_number() OVER (ORDER BY executors DESC, app_id) AS place
    FROM spark_apps a
    WHERE a.cluster_id = c.cluster_id AND executors IS NOT NULL
      AND (c.max_executors IS NULL OR executors <= c.max_executors)
    QUALIFY place <= 2
) ON true
