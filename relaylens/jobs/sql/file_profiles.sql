SELECT file_id, section AS profile,
       max(value) FILTER (key = 'token') AS token,
       max(value) FILTER (key = 'account') AS account_id
FROM (${credential_lines})
WHERE section IS NOT NULL
GROUP BY ALL
