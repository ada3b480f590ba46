SELECT 'inventory_daily' AS table_name,
       count(*) FILTER (failure_reason = '') AS curated_rows,
       count(*) FILTER (failure_reason <> '') AS quarantined_rows,
       count(*) AS total_input_rows,
       avg((failure_reason = '')::INT) AS row_pass_rate
FROM {judged_inventory}
