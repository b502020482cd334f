SELECT app_id, cluster_id, sum(duration_ms)::BIGINT AS total_ms,
       avg(sum(duration_ms)) OVER (PARTITION BY cluster_id) AS cluster_mean_ms
FROM (SELECT DISTINCT * FROM sql_statements) JOIN spark_apps USING (app_id)
GROUP BY app_id, cluster_id
QUALIFY total_ms > cluster_mean_ms
