SELECT statement_id,
       if(len(string_split(sql_text, '''')) > 2, string_split(sql_text, '''')[2], NULL)
           AS first_literal,
       len(regexp_extract_all(sql_text, '[0-9]+')) AS n_numbers,
       trim(regexp_replace(sql_text, '[^0-9]+', ',', 'g'), ',') AS numbers,
       regexp_replace(sql_text, '[0-9]+', '#', 'g') AS masked
FROM sql_statements
