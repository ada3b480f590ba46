SELECT *, 'run_001' AS ingest_run_id,
       year(event_date)::INT AS year, month(event_date)::INT AS month
FROM {passed_inventory}
