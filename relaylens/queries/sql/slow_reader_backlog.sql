-- Amounts are thousandths of a byte, of which one drains in each microsecond.
WITH arrivals AS (
    SELECT conn_id, read_at, 1000 * sum(octet_length(chunk)) AS amount
    FROM (SELECT DISTINCT * FROM relay_chunks WHERE direction = 'down' AND chunk <> ''::BLOB)
    GROUP BY ALL
),
totals AS (
    SELECT *, sum(amount) OVER (PARTITION BY conn_id ORDER BY read_at) - epoch_us(read_at) AS net
    FROM arrivals
),
contents AS (
    SELECT *, net - min(net - amount) OVER (PARTITION BY conn_id ORDER BY read_at) AS content
    FROM totals
)
SELECT conn_id, ((max(content) + 999) // 1000)::BIGINT AS peak_bytes,
       first(read_at ORDER BY content DESC, read_at) AS peak_at,
       CASE WHEN closed_at IS NOT NULL THEN (999 + greatest(0, max(
           content - (epoch_us(closed_at) - epoch_us(read_at))
       ) FILTER (read_at <= closed_at))) // 1000 END::BIGINT AS left_bytes
FROM relay_connections JOIN contents USING (conn_id)
GROUP BY conn_id, closed_at
