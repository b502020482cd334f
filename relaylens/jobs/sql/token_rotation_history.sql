WITH versions AS (
    SELECT home_id, file_id, saved_at, row_number() OVER w AS version,
           lead(saved_at) OVER w AS next_at
    FROM profile_files
    WINDOW w AS (PARTITION BY home_id ORDER BY saved_at, file_id)
),
marked AS (
    SELECT *, (lag(version) OVER w = version - 1 AND lag(token) OVER w = token) IS NOT TRUE AS opens
    FROM versions JOIN (${file_profiles}) USING (file_id)
    WHERE token IS NOT NULL
    WINDOW w AS (PARTITION BY home_id, profile ORDER BY version)
),
runs AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY home_id, profile ORDER BY version) AS run
    FROM marked
)
SELECT home_id, profile, first(file_id ORDER BY version) AS first_file_id,
       sha256(min(token)) AS token_sha256, min(saved_at) AS valid_from,
       last(next_at ORDER BY version) AS valid_to, count(*) AS n_versions
FROM runs
GROUP BY home_id, profile, run
