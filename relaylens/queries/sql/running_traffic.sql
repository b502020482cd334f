SELECT conn_id, direction, seq, app_id,
       (sum(octet_length(chunk)) OVER w)::BIGINT AS running_bytes,
       avg(octet_length(chunk)) OVER (w ROWS 9 PRECEDING) AS moving_mean_bytes
FROM (SELECT DISTINCT * FROM relay_chunks)
WINDOW w AS (PARTITION BY app_id ORDER BY read_at, conn_id, direction, seq)
