WITH RECURSIVE pings AS (
    SELECT conn_id, sent_at, row_number() OVER (PARTITION BY conn_id ORDER BY sent_at) AS ping_no,
           min(rtt_ms) AS rtt_ms
    FROM relay_pings WHERE isfinite(rtt_ms) GROUP BY conn_id, sent_at
),
smoothed(conn_id, sent_at, ping_no, smoothed_ms) AS (
    SELECT * FROM pings WHERE ping_no = 1
    UNION ALL
    SELECT p.conn_id, p.sent_at, p.ping_no, smoothed_ms * 7 / 8 + rtt_ms / 8
    FROM smoothed s JOIN pings p ON p.conn_id = s.conn_id AND p.ping_no = s.ping_no + 1
)
SELECT * FROM smoothed
