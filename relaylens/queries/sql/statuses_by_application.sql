SELECT app_id, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'failed') AS n_failed,
       count(*) FILTER (status = 'cancelled') AS n_cancelled,
       count(*) - n_ok - n_failed - n_cancelled AS n_other
FROM (SELECT DISTINCT * FROM sql_statements)
GROUP BY app_id
