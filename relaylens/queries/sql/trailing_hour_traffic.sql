SELECT conn_id, direction, seq, app_id, count(*) OVER w AS hour_chunks,
       (sum(octet_length(chunk)) OVER w)::BIGINT AS hour_bytes
FROM (SELECT DISTINCT * FROM relay_chunks)
WINDOW w AS (PARTITION BY app_id ORDER BY read_at RANGE INTERVAL 1 HOUR PRECEDING)
