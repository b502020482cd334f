WITH starts AS (
    SELECT 'session' AS origin, request_id AS start_id, home_id, app_id, listen_address AS address,
           listen_port AS port, requested_at AS since,
           CASE WHEN stopped_at IS NULL AND request_id IN (
               SELECT request_id FROM relay_connections WHERE outcome IS DISTINCT FROM 'refused'
           ) THEN TIMESTAMP '9999-12-31' ELSE stopped_at END AS until
    FROM (${connection_plans}) JOIN session_requests USING (request_id)
    UNION ALL
    SELECT 'launch', launch_id, home_id, NULL, address,
           try_cast(regexp_extract(port_text, '^[0-9]+$') AS BIGINT), launched_at, stopped_at
    FROM (${validated_launches})
    JOIN relay_launches USING (launch_id) LEFT JOIN launch_stops USING (launch_id)
    WHERE status = 'ok'
),
listeners AS (
    SELECT *, address IN ('0.0.0.0', '') AS everywhere,
           CASE WHEN address LIKE '/%' THEN address
                WHEN port BETWEEN 1 AND 65535 THEN port::VARCHAR END AS endpoint
    FROM starts
)
SELECT l.origin, l.start_id, home_id, endpoint, h.origin AS holder_origin, h.start_id AS holder_id,
       epoch_us(nullif(h.until, TIMESTAMP '9999-12-31')) - epoch_us(l.since) AS held_for_us,
       l.app_id = h.app_id AS same_app
FROM listeners l JOIN listeners h USING (home_id, endpoint)
WHERE (h.since, h.origin, h.start_id) < (l.since, l.origin, l.start_id) AND h.until > l.since
  AND (h.address = l.address OR h.everywhere OR l.everywhere)
QUALIFY row_number() OVER (
    PARTITION BY l.origin, l.start_id ORDER BY h.until DESC, h.origin DESC, h.start_id DESC
) = 1
