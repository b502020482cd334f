SELECT statement_id, s.app_id, a.cluster_id, account_id, cloud_region
FROM sql_statements s
LEFT JOIN spark_apps a USING (app_id)
LEFT JOIN compute_clusters USING (cluster_id)
