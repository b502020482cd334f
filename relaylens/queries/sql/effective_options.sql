WITH options AS (
    SELECT request_id, generate_subscripts(configs, 1) AS place, unnest(configs) AS option
    FROM session_requests
),
latest AS (
    SELECT request_id, option.conf_name AS conf_name,
           last(option.conf_value ORDER BY place) AS conf_value
    FROM options WHERE option.conf_name IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY request_id) AS n_settings
FROM latest WHERE conf_value IS NOT NULL
