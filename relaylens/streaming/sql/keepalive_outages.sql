WITH on_time AS (FROM ping_reports WHERE shipped_at <= sent_at + INTERVAL 1 HOUR),
minutes AS (
    SELECT conn_id, date_trunc('minute', sent_at) AS minute,
           bool_or(isfinite(rtt_ms)) IS NOT TRUE AS dead
    FROM on_time GROUP BY ALL
),
linked AS (
    SELECT *, lead(minute) OVER w AS next_minute,
           (lag(dead) OVER w AND minute <= lag(minute) OVER w + INTERVAL 5 MINUTES) IS NOT TRUE
               AS opens
    FROM minutes WINDOW w AS (PARTITION BY conn_id ORDER BY minute)
),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY conn_id ORDER BY minute) AS run FROM linked)
SELECT conn_id, min(minute) AS outage_start, max(minute) + INTERVAL 1 MINUTE AS outage_end,
       count(*) AS n_dead_minutes,
       (last(next_minute ORDER BY minute) <= max(minute) + INTERVAL 5 MINUTES) IS TRUE AS recovered,
       least(last(next_minute ORDER BY minute), max(minute) + INTERVAL 5 MINUTES)
       <= (SELECT date_trunc('minute', max(shipped_at)) - INTERVAL 121 MINUTES FROM on_time)
           AS settled
FROM runs
WHERE dead
GROUP BY conn_id, run
