SELECT text_line, count(*) AS n_copies
FROM (SELECT unnest(regexp_split_to_array(log_line || chr(10), '\r\n|\n|\r')[:-2]) AS text_line
      FROM relay_logs)
GROUP BY ALL
