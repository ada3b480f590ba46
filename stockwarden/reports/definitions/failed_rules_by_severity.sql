-- Failed rules by table and severity. A row that fails two rules counts under both.
SELECT table_name, severity,
       count(*) AS failed_rule_count,
       sum(failed_row_count) AS total_failed_rows
FROM {rule_results}
WHERE status = 'FAIL'
GROUP BY ALL
