SELECT * EXCLUDE (landed_at), 'run_001' AS ingest_run_id,
       year(order_date)::INT AS order_year, month(order_date)::INT AS order_month
FROM {passed_orders}
