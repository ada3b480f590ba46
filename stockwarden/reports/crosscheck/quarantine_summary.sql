SELECT table_name, failure_reason, count(*) AS quarantined_rows
FROM {judged_facts}
WHERE failure_reason <> ''
GROUP BY ALL
