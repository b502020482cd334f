SELECT app_id, cluster_id FROM spark_apps
WHERE app_id IN (SELECT app_id FROM relay_chunks WHERE octet_length(chunk) >= 65536)
