SELECT event_date,
       count(*) FILTER (failure_reason = '') AS curated_rows,
       count(*) FILTER (failure_reason <> '') AS quarantined_rows,
       count(*) FILTER (contains(failure_reason, 'duplicate_logical_key')) AS duplicate_rows,
       sum(units_sold) FILTER (failure_reason = '') AS curated_units_sold
FROM {judged_inventory}
GROUP BY ALL
