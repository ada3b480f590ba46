SELECT * EXCLUDE (landed_at), 'run_001' AS ingest_run_id,
       year(received_date)::INT AS received_year, month(received_date)::INT AS received_month
FROM {passed_shipments}
