WITH stored AS (
    SELECT 'run_001' AS ingest_run_id, table_name, failure_reason FROM {judged_facts}
    UNION ALL
    SELECT 'run_002', table_name, failure_reason
    FROM {judged_facts} WHERE table_name <> 'inventory_daily'
    UNION ALL
    SELECT 'run_002', 'inventory_daily', failure_reason FROM {reports_after_resend}
), results AS (
    SELECT ingest_run_id, table_name, rule_name, checked_at, count(failure_reason) AS failing,
           if(failing > 0, 'FAIL', 'PASS') AS status
    FROM (
        SELECT table_name, rule_name, unnest(['run_001', 'run_002']) AS ingest_run_id,
               unnest(['2024-07-01T06:00:00Z', '2024-07-09T06:00:00Z']) AS checked_at
        FROM {rule_results})
    LEFT JOIN (SELECT *, unnest(split(failure_reason, '; ')) AS rule_name FROM stored)
        USING (ingest_run_id, table_name, rule_name)
    GROUP BY ingest_run_id, table_name, rule_name, checked_at
), history AS (
    -- The history as it stood after each run.
    SELECT * FROM (
        SELECT *, unnest(['run_001', 'run_002']) AS after FROM (
            SELECT DISTINCT ingest_run_id, table_name, rule_name, checked_at,
                   failed_row_count AS failing, status, false AS is_new
            FROM dq_rule_history
            UNION ALL
            SELECT *, true FROM results))
    WHERE is_new = (ingest_run_id IN ('run_001', after))
), monitored AS (
    SELECT after AS ingest_run_id, table_name,
           count(DISTINCT (run, checked_at)) AS recorded_checks,
           count(*) FILTER (run = after AND status = 'FAIL' AND is_worse) AS alert_count
    FROM (
        SELECT * RENAME (ingest_run_id AS run), last(status) OVER earlier = 'PASS'
               OR failing * count(*) OVER earlier > 3 * sum(failing) OVER earlier AS is_worse
        FROM history
        WINDOW earlier AS (PARTITION BY after, table_name, rule_name
            ORDER BY checked_at, ingest_run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
    GROUP BY after, table_name
), sizes AS (
    SELECT ingest_run_id, table_name,
           sum(size) FILTER (failure_reason = '') AS passed, sum(size) AS total,
           first(failure_reason ORDER BY size DESC, failure_reason)
               FILTER (failure_reason <> '') AS top_failure_reason
    FROM (SELECT *, count(*) AS size FROM stored GROUP BY ALL)
    GROUP BY ALL
)
SELECT ingest_run_id, table_name, checked_at, quality_score, recorded_checks, alert_count,
       coalesce(passed, 0)::BIGINT AS curated_rows,
       (coalesce(total, 0) - curated_rows)::BIGINT AS quarantined_rows,
       curated_rows / total AS row_pass_rate, top_failure_reason
FROM (
    SELECT ingest_run_id, table_name, checked_at, avg((status = 'PASS')::INT) AS quality_score
    FROM results GROUP BY ALL)
JOIN monitored USING (ingest_run_id, table_name)
LEFT JOIN sizes USING (ingest_run_id, table_name)
