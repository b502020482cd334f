SELECT statement_id, request_id, lag(statement_id) OVER w AS previous_id,
       lead(statement_id) OVER w AS next_id,
       epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER w) AS gap_us,
       first_value(statement_id) OVER w AS first_id,
       nth_value(statement_id, 2)
           OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS second_id,
       last_value(status IGNORE NULLS) OVER w AS last_known_status
FROM (SELECT DISTINCT * FROM sql_statements)
WINDOW w AS (PARTITION BY request_id ORDER BY submitted_at, statement_id)
