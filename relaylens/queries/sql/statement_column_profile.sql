WITH cells(column_name, cell) AS (
    SELECT 'duration_ms', duration_ms::DOUBLE FROM sql_statements
    UNION ALL SELECT 'input_bytes', input_bytes FROM sql_statements
    UNION ALL SELECT 'result_rows', result_rows FROM sql_statements
    UNION ALL SELECT 'cpu_seconds', cpu_seconds FROM sql_statements
)
SELECT column_name, count(cell) AS n_values,
       (SELECT count(*) FROM sql_statements) - count(cell) AS n_missing, avg(cell) AS mean_value,
       stddev_samp(cell) AS stddev_value, min(cell) AS min_value, max(cell) AS max_value
FROM (SELECT unnest(['duration_ms', 'input_bytes', 'result_rows', 'cpu_seconds']) AS column_name)
LEFT JOIN (SELECT * FROM cells WHERE isfinite(cell)) USING (column_name)
GROUP BY column_name
