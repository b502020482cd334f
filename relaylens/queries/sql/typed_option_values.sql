WITH options AS (
    SELECT request_id, generate_subscripts(configs, 1) - 1 AS entry_no,
           regexp_replace(unnest(configs).conf_value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
               AS text
    FROM session_requests
)
SELECT request_id, entry_no,
       if(regexp_full_match(text, '[+-]?\d+'), try_cast(text AS BIGINT), NULL) AS as_long,
       if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
          try_cast(try_cast(text AS DECIMAL(38, 20)) AS DECIMAL(12, 2))::DOUBLE, NULL) AS as_amount,
       CASE WHEN lower(text) IN ('t', 'true', 'y', 'yes', '1') THEN true
            WHEN lower(text) IN ('f', 'false', 'n', 'no', '0') THEN false END AS as_boolean,
       if(regexp_full_match(text, '\d{4}-\d\d?-\d\d?') AND text NOT LIKE '0000%',
          try_cast(text AS DATE), NULL) AS as_date
FROM options
