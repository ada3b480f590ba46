SELECT table_name, checked_at AS latest_checked_at, count(*) AS total_rules,
       count(*) FILTER (status = 'PASS') AS passed_rules,
       count(*) FILTER (status = 'FAIL') AS failed_rules,
       avg((status = 'PASS')::INT) AS quality_score
FROM {rule_status_latest}
GROUP BY ALL
