SELECT statement_id, app_id, duration_ms, app_mean_ms
FROM (SELECT *, avg(duration_ms) OVER (PARTITION BY app_id) AS app_mean_ms
      FROM (SELECT DISTINCT * FROM sql_statements))
WHERE duration_ms > app_mean_ms
  AND request_id IN (SELECT request_id FROM relay_connections WHERE outcome = 'dropped')
  AND app_id IN (SELECT app_id FROM spark_apps WHERE executors >= 8)
