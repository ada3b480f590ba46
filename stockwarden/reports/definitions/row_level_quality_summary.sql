-- The share of stock reports that passed every rule.
SELECT 'inventory_daily' AS table_name,
       count_if(passed) AS curated_rows,
       count_if(NOT passed) AS quarantined_rows,
       count(*) AS total_input_rows,
       try_divide(count_if(passed), count(*)) AS row_pass_rate
FROM {inventory_outcomes}
