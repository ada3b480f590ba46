SELECT ingest_run_id, table_name, checked_at, count(*) AS total_rules,
       count(*) FILTER (status = 'PASS') AS passed_rules,
       count(*) FILTER (status = 'FAIL') AS failed_rules,
       avg((status = 'PASS')::INT) AS quality_score
FROM (SELECT DISTINCT * FROM dq_rule_history)
GROUP BY ALL
