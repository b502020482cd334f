WITH uses(origin, start_id, home_id, token, used_at) AS (
    SELECT 'session', request_id, home_id, token, requested_at FROM session_requests
    UNION ALL SELECT 'launch', launch_id, home_id, token, launched_at FROM relay_launches
),
versions AS (
    SELECT file_id, home_id, saved_at,
           lead(saved_at, 1, 'infinity') OVER (PARTITION BY home_id ORDER BY saved_at, file_id)
               AS replaced_at
    FROM profile_files
),
held AS (SELECT * FROM versions JOIN (${file_profiles}) USING (file_id))
SELECT origin, start_id, u.home_id,
       CASE WHEN max(replaced_at) IS NULL THEN 'unknown'
            WHEN max(replaced_at) > used_at THEN 'current' ELSE 'retired' END AS standing,
       if(standing = 'retired', max(replaced_at), NULL) AS retired_at
FROM uses u LEFT JOIN held h ON h.home_id = u.home_id AND h.token = u.token AND saved_at <= used_at
WHERE u.token <> ''
GROUP BY origin, start_id, u.home_id, used_at
