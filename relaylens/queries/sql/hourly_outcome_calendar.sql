WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(opened_at)), max(opened_at),
                                  INTERVAL 1 HOUR)) AS hour_start
    FROM relay_connections
),
calendar AS (SELECT hour_start, unnest(['closed', 'dropped', 'refused']) AS outcome FROM hours)
SELECT hour_start, k.outcome, count(conn_id) AS n_connections
FROM calendar k
LEFT JOIN relay_connections c
    ON date_trunc('hour', opened_at) = hour_start AND c.outcome = k.outcome
GROUP BY ALL
