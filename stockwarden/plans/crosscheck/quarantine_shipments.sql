SELECT * EXCLUDE (landed_at), 'run_001' AS ingest_run_id, 'shipments' AS table_name,
       '2024-07-01T06:00:00Z' AS failed_at
FROM {judged_shipments}
WHERE failure_reason <> ''
