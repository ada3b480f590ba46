SELECT table_name, rule_name, ingest_run_id, severity, status, failed_row_count, checked_at
FROM dq_rule_history
QUALIFY rank() OVER (PARTITION BY table_name ORDER BY checked_at DESC) = 1
