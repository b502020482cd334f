SELECT date_trunc('hour', read_at) AS window_start, direction, count(*) AS n_rows,
       sum(octet_length(chunk))::BIGINT AS n_bytes
FROM relay_chunks
GROUP BY ALL
