SELECT statement_id,
       if(stage_ms IS NULL, NULL, coalesce(list_sum(stage_ms), 0) / 1000) AS total_seconds,
       len([ms FOR ms IN stage_ms IF ms > 1000]) AS n_slow,
       list_count(stage_ms) < len(stage_ms) AS any_missing,
       list_max([stage_ms[n + 1] - stage_ms[n] FOR n IN range(1, len(stage_ms))]) AS max_rise_ms
FROM sql_statements
