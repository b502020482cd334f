WITH accepted AS (
    SELECT request_id, v.account_id, v.app_id, v.cluster_id,
           coalesce(scheme, 'wss') AS scheme, coalesce(host, 'gateway.example') AS host,
           coalesce(port, -1) AS port, coalesce(bind_address, '0.0.0.0') AS address,
           coalesce(ping_interval, -1) AS ping, coalesce(use_java, false) AS java
    FROM (${validated_requests}) v JOIN session_requests USING (request_id)
    WHERE status = 'ok'
)
SELECT request_id, account_id, if(java, 'java', 'relay') AS bridge,
       if(java, NULL, scheme || '://' || host || '/cluster/' || cluster_id || '/app/' || app_id
                      || '/connect?accountId=' || account_id) AS gateway_url,
       if(java OR port <> -1 OR address LIKE '/%', address, NULL) AS listen_address,
       if(java AND port = -1, 15002, port)::BIGINT AS listen_port,
       if(listen_address IS NULL OR address LIKE '/%', 'unix', 'tcp') AS transport,
       NOT java AND ping > 0 AND NOT isnan(ping) AS keepalive,
       CASE WHEN transport = 'unix' THEN 'remove_socket' WHEN java THEN 'stop_bridge'
            ELSE 'none' END AS cleanup
FROM accepted
