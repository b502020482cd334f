SELECT launch_id, coalesce(port, '15002') AS port_text,
       coalesce(listen_address, '0.0.0.0') AS address, (token <> '') IS TRUE AS has_token,
       CASE WHEN address LIKE '/%' THEN 'socket'
            WHEN address IN ('0.0.0.0', '') THEN 'all_interfaces'
            ELSE 'one_address' END AS exposure,
       CASE WHEN url IS NULL THEN 'missing_url'
            WHEN regexp_matches(url, '^[wW][sS]{1,2}://') THEN 'ok'
            ELSE 'bad_scheme' END AS status
FROM relay_launches
