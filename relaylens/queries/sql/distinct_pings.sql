SELECT conn_id, sent_at, count(*) AS n_versions, min(rtt_ms) FILTER (isfinite(rtt_ms)) AS rtt_ms
FROM (SELECT DISTINCT * FROM relay_pings)
GROUP BY ALL
