WITH limits AS (
    SELECT conn_id, direction,
           coalesce(min(seq) FILTER (octet_length(chunk) = 0), max(seq)) AS last_expected
    FROM relay_chunks GROUP BY ALL
),
present AS (
    SELECT DISTINCT conn_id, direction, seq FROM relay_chunks JOIN limits USING (conn_id, direction)
    WHERE seq BETWEEN 0 AND last_expected
)
SELECT conn_id, direction,
       lag(seq, 1, -1) OVER (PARTITION BY conn_id, direction ORDER BY seq) + 1 AS first_missing,
       seq - 1 AS last_missing, seq - first_missing AS n_missing
FROM present
QUALIFY n_missing > 0
