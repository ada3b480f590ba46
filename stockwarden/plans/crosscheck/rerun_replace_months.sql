SELECT event_date, store_id, product_id, inventory_on_hand, units_sold, price, ingest_run_id,
       year(event_date)::INT AS year, month(event_date)::INT AS month
FROM (
    SELECT *, 'run_001' AS ingest_run_id FROM {passed_inventory}
    UNION ALL
    SELECT *, 'run_002' FROM {passed_resend}
)
QUALIFY ingest_run_id = max(ingest_run_id) OVER (PARTITION BY date_trunc('month', event_date))
