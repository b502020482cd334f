WITH statements AS (SELECT DISTINCT * FROM sql_statements)
SELECT statement_id, generate_subscripts(tables_read, 1) - 1 AS entry_no, app_id,
       unnest(tables_read) AS table_name
FROM statements
UNION ALL
SELECT statement_id, NULL, app_id, NULL FROM statements WHERE coalesce(len(tables_read), 0) = 0
