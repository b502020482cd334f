SELECT conn_id, request_id, home_id, cluster_id,
       epoch_us(opened_at) - epoch_us(requested_at) AS wait_us
FROM relay_connections JOIN session_requests USING (request_id)
