WITH RECURSIVE traced AS (
    SELECT request_id, request_id AS root_id, 0::BIGINT AS depth, requested_at AS root_at
    FROM session_requests
    WHERE retry_of IS NULL OR retry_of NOT IN (SELECT request_id FROM session_requests)
    UNION ALL
    SELECT r.request_id, root_id, depth + 1, root_at
    FROM session_requests r JOIN traced t ON r.retry_of = t.request_id
)
SELECT request_id, root_id, depth, epoch_us(requested_at) - epoch_us(root_at) AS since_root_us
FROM session_requests LEFT JOIN traced USING (request_id)
