SELECT statement_id, app_id, row_number() OVER total AS row_no, ntile(4) OVER total AS quartile,
       rank() OVER tied AS rank_no, dense_rank() OVER tied AS dense_no,
       percent_rank() OVER tied AS rank_share, cume_dist() OVER tied AS cumulative_share
FROM (SELECT DISTINCT * FROM sql_statements)
WHERE duration_ms IS NOT NULL
WINDOW tied AS (PARTITION BY app_id ORDER BY duration_ms DESC),
       total AS (PARTITION BY app_id ORDER BY duration_ms DESC, statement_id)
