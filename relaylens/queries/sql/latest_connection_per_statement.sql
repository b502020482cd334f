WITH openings AS (
    SELECT * FROM relay_connections
    QUALIFY conn_id = max(conn_id) OVER (PARTITION BY app_id, opened_at)
)
SELECT DISTINCT statement_id, conn_id, epoch_us(submitted_at) - epoch_us(opened_at) AS age_us,
       outcome
FROM sql_statements s ASOF LEFT JOIN openings o ON s.app_id = o.app_id AND submitted_at >= opened_at
