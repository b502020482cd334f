SELECT cluster_id, spark_version, count(*) AS n_chunks, sum(octet_length(chunk))::BIGINT AS n_bytes
FROM (SELECT DISTINCT * FROM relay_chunks) JOIN spark_apps USING (app_id)
GROUP BY ALL
