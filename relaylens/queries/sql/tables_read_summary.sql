SELECT statement_id, len(tables_read) AS n_entries, tables_read[1] AS first_table,
       tables_read[-1] AS last_table,
       if(tables_read IS NULL, NULL,
          coalesce(list_aggregate(tables_read[2:], 'string_agg', ','), '')) AS other_tables,
       if(tables_read IS NULL, NULL,
          coalesce(list_aggregate(list_sort(list_distinct(tables_read)), 'string_agg', ','), ''))
           AS distinct_tables,
       list_contains(tables_read, 'core.brell_log')::BIGINT
           + list_contains(tables_read, 'mart.brell_log')::BIGINT AS n_watched
FROM sql_statements
