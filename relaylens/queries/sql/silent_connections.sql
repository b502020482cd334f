SELECT conn_id, request_id, opened_at, outcome FROM relay_connections
WHERE conn_id NOT IN (SELECT conn_id FROM relay_chunks)
