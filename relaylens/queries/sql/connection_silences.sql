WITH times(conn_id, moment, is_read) AS (
    SELECT conn_id, epoch_us(read_at), true FROM relay_chunks
    UNION SELECT conn_id, epoch_us(sent_at), false FROM relay_pings
),
gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY conn_id, is_read ORDER BY moment) AS own_gap,
           moment - lag(moment) OVER (PARTITION BY conn_id ORDER BY moment) AS any_gap
    FROM times
)
SELECT conn_id, count(*) FILTER (is_read) AS n_read_times,
       count(*) FILTER (NOT is_read) AS n_ping_times,
       max(own_gap) FILTER (is_read) AS data_silence_us, nullif(max(any_gap), 0) AS any_silence_us
FROM gaps
GROUP BY ALL
