SELECT DISTINCT conn_id, statement_id, request_id,
       epoch_us(submitted_at) - epoch_us(opened_at) AS delay_us
FROM relay_connections JOIN sql_statements USING (request_id)
WHERE delay_us BETWEEN 0 AND 60000000
