SELECT date_trunc('hour', sent_at) - to_hours(back) AS window_start, count(*) AS n_reports,
       count(*) FILTER (isfinite(rtt_ms) IS NOT TRUE) AS n_unanswered,
       avg(rtt_ms) FILTER (isfinite(rtt_ms)) AS mean_rtt_ms
FROM relay_pings, range(2) AS hours(back)
GROUP BY ALL
