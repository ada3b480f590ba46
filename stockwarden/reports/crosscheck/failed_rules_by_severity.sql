SELECT table_name, severity, count(*) AS failed_rule_count,
       sum(failed_row_count)::BIGINT AS total_failed_rows
FROM {rule_results}
WHERE failed_row_count > 0
GROUP BY ALL
