SELECT conn_id, request_id AS session_id, peer.host AS peer_host, peer.port::BIGINT AS peer_port,
       epoch_us(closed_at) - epoch_us(opened_at) AS open_us, closed_at IS NULL AS still_open
FROM relay_connections
