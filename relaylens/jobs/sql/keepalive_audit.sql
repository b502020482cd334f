WITH audited AS (
    SELECT conn_id, opened_at, closed_at, ping_interval
    FROM relay_connections JOIN session_requests USING (request_id)
    WHERE outcome IS DISTINCT FROM 'refused' AND use_java IS NOT TRUE
      AND isfinite(ping_interval) AND ping_interval > 0
),
pings AS (
    SELECT conn_id, sent_at, bool_or(isfinite(rtt_ms)) IS TRUE AS answered
    FROM relay_pings GROUP BY ALL
),
moments(conn_id, moment, answered) AS (
    SELECT * FROM pings
    UNION ALL SELECT conn_id, opened_at, NULL FROM audited
    UNION ALL SELECT conn_id, closed_at, NULL FROM audited WHERE closed_at IS NOT NULL
),
gaps AS (
    SELECT *, epoch_us(moment)
              - epoch_us(lag(moment) OVER (PARTITION BY conn_id ORDER BY moment)) AS gap
    FROM moments
)
SELECT conn_id, count(answered) AS n_pings, count(*) FILTER (NOT answered) AS n_unanswered,
       max(gap) AS longest_gap_us, (max(gap) > 1500000 * max(ping_interval)) IS TRUE AS overdue
FROM audited JOIN gaps USING (conn_id)
GROUP BY conn_id
