SELECT app_id, direction, count(*) AS n_chunks, count(*) FILTER (size = 0) AS n_empty,
       sum(size)::BIGINT AS n_bytes, avg(size) AS mean_bytes, max(size) AS max_bytes,
       min(read_at) AS first_read_at
FROM (SELECT DISTINCT *, octet_length(chunk) AS size FROM relay_chunks)
GROUP BY ALL
HAVING count(*) >= 10
