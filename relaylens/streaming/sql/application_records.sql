SELECT app_id, count(*) AS n_reports, count(*) FILTER (status = 'failed') AS n_failed,
       max(submitted_at) AS last_submitted_at,
       date_trunc('second', max(submitted_at)) + INTERVAL 72 HOURS
           < date_trunc('second', max(max(submitted_at)) OVER ()) AS idle
FROM sql_statements
GROUP BY app_id
