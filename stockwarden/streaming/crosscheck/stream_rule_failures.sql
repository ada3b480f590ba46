SELECT landed_at::DATE AS landing_date, rule_name, severity, count(*) AS checked_rows,
       count(*) FILTER (list_contains(split(failure_reason, '; '), rule_name)) AS failed_row_count,
       if(failed_row_count > 0, 'FAIL', 'PASS') AS status
FROM (SELECT *, 'inventory_daily' AS table_name FROM {singly_judged_inventory})
JOIN (SELECT table_name, rule_name, severity FROM {rule_results}) USING (table_name)
WHERE rule_name <> 'duplicate_logical_key'
GROUP BY landing_date, rule_name, severity
