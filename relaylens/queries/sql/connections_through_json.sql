SELECT conn_id, request_id, app_id, opened_at, closed_at, outcome, peer IS NOT NULL AS has_peer,
       peer.host AS peer_host, peer.port::BIGINT AS peer_port
FROM relay_connections
