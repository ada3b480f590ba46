SELECT * EXCLUDE (table_name),
       (SELECT count(*) FROM {rule_results}) AS rules_checked,
       (SELECT count(*) FROM {rule_results} WHERE failed_row_count > 0) AS rules_failed
FROM {row_level_quality_summary}
