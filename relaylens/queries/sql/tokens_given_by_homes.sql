SELECT home_id, token, count(*) AS n_copies
FROM (SELECT home_id, token FROM session_requests
      UNION ALL SELECT home_id, token FROM relay_launches)
GROUP BY ALL
