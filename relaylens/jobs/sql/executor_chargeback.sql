WITH runs AS (
    SELECT app_id, executors, epoch_us(started_at) AS start,
           epoch_us(least(ended_at, TIMESTAMP '2025-03-31')) AS stop
    FROM spark_apps WHERE executors > 0
),
stays AS (
    SELECT c.app_id, home_id, epoch_us(opened_at) AS start,
           coalesce(epoch_us(closed_at), epoch_us(stopped_at), 9223372036854775807) AS stop
    FROM relay_connections c JOIN session_requests USING (request_id)
    WHERE outcome IS DISTINCT FROM 'refused'
),
cuts AS (
    SELECT app_id, unnest([start, stop]) AS cut FROM runs
    UNION SELECT app_id, unnest([start, stop]) FROM stays
),
stretches AS (
    SELECT app_id, executors, cut, lead(cut) OVER (PARTITION BY app_id ORDER BY cut) - cut AS length
    FROM cuts JOIN runs USING (app_id) WHERE cut BETWEEN start AND stop
),
users AS (
    SELECT DISTINCT t.*, home_id
    FROM stretches t LEFT JOIN stays s ON s.app_id = t.app_id AND start <= cut AND cut < stop
    WHERE length > 0
)
SELECT app_id, home_id, sum(length)::BIGINT AS held_us, sum(share) / 1e6 AS executor_seconds
FROM (SELECT *, length / count(*) OVER (PARTITION BY app_id, cut) * executors AS share FROM users)
GROUP BY ALL
