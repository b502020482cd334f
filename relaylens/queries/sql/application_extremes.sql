SELECT app_id, first(status ORDER BY submitted_at, statement_id) AS first_status,
       last(status ORDER BY submitted_at, statement_id) AS last_status,
       first(statement_id ORDER BY duration_ms DESC, statement_id)
           FILTER (duration_ms IS NOT NULL) AS slowest_id,
       max(duration_ms) AS slowest_ms
FROM sql_statements
GROUP BY ALL
