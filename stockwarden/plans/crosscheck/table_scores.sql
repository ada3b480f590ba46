SELECT ingest_run_id, table_name, count(*) AS total_rules,
       count(*) FILTER (failed_row_count = 0) AS passed_rules,
       count(*) FILTER (failed_row_count > 0) AS failed_rules,
       avg((failed_row_count = 0)::INT) AS quality_score, checked_at
FROM {rule_results}
GROUP BY ALL
