WITH delivered AS (
    SELECT *, date_trunc('hour', read_at) AS window_start,
           CASE WHEN shipped_at < '2025-03-11 12:30' THEN 1
                WHEN shipped_at <= read_at + INTERVAL 1 HOUR THEN 2 ELSE 3 END AS delivery
    FROM relay_chunks
),
watermarks AS (
    SELECT number, max(read_at) FILTER (delivery < number) - INTERVAL 1 HOUR AS watermark
    FROM delivered, range(1, 5) AS deliveries(number)
    GROUP BY ALL
)
SELECT window_start, count(*) AS n_rows, sum(octet_length(chunk))::BIGINT AS n_bytes
FROM delivered JOIN watermarks ON number = delivery
WHERE (window_start + INTERVAL 1 HOUR <= watermark) IS NOT TRUE
  AND window_start + INTERVAL 1 HOUR <= (SELECT watermark FROM watermarks WHERE number = 4)
GROUP BY ALL
