SELECT read_at::DATE AS read_day, app_id, direction, count(*) AS n_chunks,
       sum(octet_length(chunk))::BIGINT AS n_bytes, max(read_at) AS last_read_at
FROM (SELECT DISTINCT * FROM relay_chunks)
GROUP BY ALL
