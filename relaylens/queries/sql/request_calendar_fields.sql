SELECT request_id, requested_at::DATE AS request_day, isodow(requested_at) AS weekday,
       date_trunc('week', requested_at)::DATE AS week_start,
       (request_day + INTERVAL 1 MONTH)::DATE AS month_later,
       requested_at + INTERVAL 36 HOURS AS expires_at,
       strftime(requested_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York',
                '%Y-%m-%d %H:%M:%S') AS local_time,
       stopped_at::DATE - request_day AS days_open
FROM session_requests
