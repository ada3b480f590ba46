SELECT * EXCLUDE (engine) FROM dq_rule_history WHERE ingest_run_id <> 'run_001'
UNION ALL
SELECT * FROM {rule_results}
