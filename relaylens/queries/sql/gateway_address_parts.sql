-- DuckDB cannot decode escapes that are not valid UTF-8; the unit tests cover those.
WITH valid AS (
    SELECT launch_id, url, split_part(url, '#', 1) AS address,
           regexp_extract(split_part(address, '?', 1), '^(\w+)://([^:/]+):?(\d*)(.*)',
                          ['scheme', 'host', 'port', 'path']) AS part,
           if(contains(address, '?'), address[strpos(address, '?') + 1:], NULL) AS query
    FROM relay_launches
    WHERE regexp_full_match(url, '[A-Za-z]+://[A-Za-z0-9.-]+(:\d{1,5})?([/?#].*)?')
      AND regexp_full_match(url, '([!-$&-~]|%[0-9A-Fa-f]{2})*')
)
SELECT launch_id, valid.url IS NOT NULL AS is_valid, lower(part.scheme) AS scheme,
       lower(part.host) AS host, nullif(part.port, '')::BIGINT AS port, part.path AS path,
       if(contains(valid.url, '#'), valid.url[strpos(valid.url, '#') + 1:], NULL) AS fragment,
       url_decode(replace(
           [piece[11:] FOR piece IN string_split(query, '&') IF piece LIKE 'accountId=%'][1],
           '+', ' ')) AS account_id
FROM relay_launches LEFT JOIN valid USING (launch_id)
