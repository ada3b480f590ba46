-- The share of passed rules in every recorded check. Results that were stored twice count once.
SELECT ingest_run_id, table_name, checked_at,
       count(*) AS total_rules,
       count_if(status = 'PASS') AS passed_rules,
       count_if(status = 'FAIL') AS failed_rules,
       passed_rules / total_rules AS quality_score
FROM (SELECT DISTINCT ingest_run_id, table_name, checked_at, rule_name, status FROM {rule_results})
GROUP BY ingest_run_id, table_name, checked_at
