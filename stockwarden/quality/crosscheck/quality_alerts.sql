SELECT table_name, rule_name, ingest_run_id, checked_at, severity, failed_row_count,
       avg(failed_row_count) OVER earlier AS baseline_failed_rows,
       CASE WHEN last(status) OVER earlier = 'PASS' THEN 'new_failure'
            WHEN failed_row_count * count(*) OVER earlier > 3 * sum(failed_row_count) OVER earlier
                THEN 'spike'
       END AS alert_type
FROM (SELECT DISTINCT * FROM dq_rule_history)
WINDOW earlier AS (PARTITION BY table_name, rule_name ORDER BY checked_at, ingest_run_id
                   ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY status = 'FAIL' AND alert_type IS NOT NULL
