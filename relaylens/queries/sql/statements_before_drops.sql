SELECT DISTINCT conn_id, statement_id, epoch_us(closed_at) - epoch_us(submitted_at) AS lead_us,
       c.request_id = s.request_id AS same_session
FROM relay_connections c JOIN sql_statements s USING (app_id)
WHERE outcome = 'dropped' AND lead_us BETWEEN 0 AND 60000000
