WITH chunks AS (
    SELECT *, row_number() OVER w - 1 AS place, min(size) OVER w AS least_size
    FROM (SELECT DISTINCT conn_id, direction, seq, octet_length(chunk) AS size FROM relay_chunks)
    WHERE seq >= 0
    WINDOW w AS (PARTITION BY conn_id, direction ORDER BY seq)
),
streams AS (
    SELECT conn_id, direction,
           count(*) FILTER (seq = place AND least_size > 0) AS n_forwarded,
           coalesce(sum(size) FILTER (seq = place AND least_size > 0), 0)::BIGINT
               AS bytes_forwarded,
           bool_or(seq = place AND size = 0) AS ended, count(*) FILTER (seq > place) AS n_beyond
    FROM (SELECT DISTINCT conn_id, direction FROM relay_chunks)
    LEFT JOIN chunks USING (conn_id, direction)
    GROUP BY ALL
)
SELECT conn_id, direction, n_forwarded, bytes_forwarded,
       CASE WHEN ended THEN 'ended' WHEN n_beyond > 0 THEN 'waiting' ELSE 'open' END AS state,
       if(ended, 0, n_beyond) AS n_waiting
FROM streams
