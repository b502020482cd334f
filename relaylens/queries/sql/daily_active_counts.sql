SELECT read_at::DATE AS read_day, count(DISTINCT app_id) AS n_apps,
       count(DISTINCT conn_id) AS n_connections, count(DISTINCT (conn_id, direction)) AS n_streams,
       sum(DISTINCT octet_length(chunk))::BIGINT AS distinct_size_sum
FROM relay_chunks
GROUP BY ALL
