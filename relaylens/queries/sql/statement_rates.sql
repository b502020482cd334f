SELECT statement_id, ((input_bytes >> 16) + sign(input_bytes & 65535))::BIGINT AS n_reads,
       input_bytes & 65535 AS tail_bytes,
       if(input_bytes >= 0, sqrt(input_bytes), NULL) AS root_bytes,
       try_cast((abs(duration_ms::HUGEINT) + 50) // 100 * 100 AS BIGINT) AS rounded_ms,
       if(duration_ms > 0, input_bytes / duration_ms, NULL) AS bytes_per_ms,
       if(duration_ms > 0, ln(duration_ms), NULL) AS log_ms,
       list_max([1::BIGINT << n FOR n IN range(63) IF 1::BIGINT << n <= duration_ms]) AS bucket_ms
FROM sql_statements
