WITH filled AS (
    SELECT r.request_id, r.app_id, r.cluster_id, r.profile,
           coalesce(r.token, p.token) AS token,
           coalesce(r.account_id, p.account_id) AS account_id,
           p.profile IS NOT NULL AS has_section
    FROM session_requests r
    LEFT JOIN (${file_profiles}) p ON p.file_id = r.file_id AND p.profile = r.profile
)
SELECT * EXCLUDE (has_section),
       CASE WHEN app_id IS NULL THEN 'missing_app'
            WHEN cluster_id IS NULL THEN 'missing_cluster'
            WHEN token IS NOT NULL AND account_id IS NOT NULL THEN 'ok'
            WHEN profile IS NULL AND token IS NULL THEN 'missing_token'
            WHEN profile IS NULL THEN 'missing_account'
            WHEN has_section THEN 'incomplete_profile'
            ELSE 'unknown_profile' END AS status
FROM filled
