WITH events AS (
    SELECT DISTINCT home_id, peer, logged_at, event,
           list_position(['connected', 'exception', 'closed'], event) AS stage
    FROM (${relay_log_events}) JOIN relay_logs USING (line_id)
    WHERE peer <> ''
),
marked AS (
    SELECT *, event = 'connected' OR lag(event, 1, 'closed') OVER in_order = 'closed' AS opens
    FROM events WINDOW in_order AS (PARTITION BY home_id, peer ORDER BY logged_at, stage)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY home_id, peer ORDER BY logged_at, stage) AS span
    FROM marked
)
SELECT home_id, peer, max(logged_at) FILTER (event = 'connected') AS connected_at,
       max(logged_at) FILTER (event = 'closed') AS closed_at,
       epoch_us(closed_at) - epoch_us(connected_at) AS open_us,
       count(*) FILTER (event = 'exception') AS n_exceptions
FROM numbered
GROUP BY home_id, peer, span
