WITH chunks AS (
    SELECT DISTINCT conn_id, direction = 'up' AS up, seq, read_at, octet_length(chunk) AS n_bytes
    FROM relay_chunks WHERE direction IN ('up', 'down') AND octet_length(chunk) > 0
),
marked AS (
    SELECT *, up AND NOT lag(up, 1, false)
                  OVER (PARTITION BY conn_id ORDER BY read_at, up DESC, seq) AS opens
    FROM chunks
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY conn_id ORDER BY read_at, up DESC, seq) AS number
    FROM marked
),
exchanges AS (
    SELECT conn_id, min(read_at)::DATE AS exchange_day, sum(if(up, n_bytes, 0)) AS sent,
           sum(if(up, 0, n_bytes)) AS received,
           epoch_us(min(read_at) FILTER (NOT up)) - epoch_us(max(read_at) FILTER (up)) AS wait
    FROM numbered WHERE number > 0 GROUP BY conn_id, number
)
SELECT app_id, exchange_day, count(*) AS n_exchanges, count(*) - count(wait) AS n_unanswered,
       sum(sent)::BIGINT AS bytes_up, sum(received)::BIGINT AS bytes_down,
       list(wait ORDER BY wait NULLS LAST)[(50 * count(wait) + 99) // 100] AS p50_us,
       list(wait ORDER BY wait NULLS LAST)[(95 * count(wait) + 99) // 100] AS p95_us
FROM exchanges LEFT JOIN relay_connections USING (conn_id)
GROUP BY app_id, exchange_day
