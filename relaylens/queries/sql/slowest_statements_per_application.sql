SELECT app_id,
       row_number() OVER (PARTITION BY app_id ORDER BY duration_ms DESC, statement_id) AS place,
       statement_id, duration_ms
FROM (SELECT DISTINCT * FROM sql_statements)
WHERE duration_ms IS NOT NULL
QUALIFY place <= 3
