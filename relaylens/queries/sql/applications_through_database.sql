SELECT app_id, cluster_id, executors::BIGINT AS executors, started_at FROM spark_apps
