WITH RECURSIVE holdings AS (
    SELECT DISTINCT home_id, value AS token
    FROM (${credential_lines}) JOIN profile_files USING (file_id)
    WHERE key = 'token' AND value <> ''
),
links AS (
    SELECT DISTINCT a.home_id AS source, b.home_id AS target
    FROM holdings a JOIN holdings b USING (token)
),
reach(home_id, origin) AS (
    SELECT DISTINCT home_id, home_id FROM profile_files
    WHERE home_id NOT IN (SELECT target FROM links WHERE source < target)
    UNION
    SELECT target, origin FROM reach JOIN links ON source = home_id
)
SELECT home_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY home_id
