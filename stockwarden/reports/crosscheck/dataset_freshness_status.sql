SELECT 'inventory_daily' AS table_name, event_date AS latest_event_date,
       DATE '2024-07-01' AS as_of_date, (as_of_date - event_date)::INT AS days_since_latest_data,
       if(days_since_latest_data <= 2, 'Fresh', 'Stale') AS freshness_status
FROM {passed_inventory}
ORDER BY event_date DESC
LIMIT 1
