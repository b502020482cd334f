WITH cut AS (
    SELECT line_id, log_line,
           regexp_extract(
               log_line,
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}) (DEBUG|ERROR) '
               || '(\([^)]*\))? (closed|exception:.*|connected to [^ ]+ on [^ ]*:-?\d{1,9})$',
               ['time', 'level', 'peer', 'rest']) AS piece
    FROM relay_logs
),
valid AS (
    SELECT line_id, regexp_extract(piece.rest, '^[a-z]+') AS event,
           try_cast(piece.time AS TIMESTAMP) AS logged_at, piece.level AS log_level,
           coalesce(piece.peer, '') AS peer,
           if(event = 'connected', string_split(piece.rest, ' '), NULL) AS words
    FROM cut
    WHERE NOT regexp_matches(log_line, '[\r\n]') AND year(logged_at) > 0
)
SELECT line_id, coalesce(event, 'malformed') AS event, logged_at, log_level, peer, words[3] AS url,
       regexp_replace(words[5], ':[^:]*$', '') AS listen_address,
       string_split(words[5], ':')[-1]::BIGINT AS listen_port
FROM relay_logs LEFT JOIN valid USING (line_id)
