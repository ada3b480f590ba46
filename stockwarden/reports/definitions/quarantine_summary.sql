-- Quarantined rows by table and by their whole combination of failed rules.
SELECT table_name, failure_reason, row_count AS quarantined_rows
FROM {reason_counts}
WHERE failure_reason <> ''
