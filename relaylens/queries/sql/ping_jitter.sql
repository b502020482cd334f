SELECT conn_id, count(*) AS n_pings, median(rtt_ms) AS median_ms, mad(rtt_ms) AS mad_ms
FROM (SELECT conn_id, sent_at, min(rtt_ms) AS rtt_ms FROM relay_pings
      WHERE isfinite(rtt_ms) GROUP BY ALL)
GROUP BY ALL
