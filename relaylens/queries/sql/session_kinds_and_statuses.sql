SELECT request_id,
       coalesce(string_agg(kind, ',' ORDER BY submitted_at, statement_id), '') AS kinds,
       coalesce(string_agg(DISTINCT status, ',' ORDER BY status), '') AS statuses
FROM (SELECT DISTINCT * FROM sql_statements)
GROUP BY ALL
