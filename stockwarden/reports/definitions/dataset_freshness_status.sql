-- Whether the newest curated stock report is recent. Without any report there is no row.
SELECT 'inventory_daily' AS table_name,
       latest_event_date,
       {as_of} AS as_of_date,
       datediff(as_of_date, latest_event_date) AS days_since_latest_data,
       if(days_since_latest_data <= {fresh_days}, 'Fresh', 'Stale') AS freshness_status
FROM (SELECT max(event_date) AS latest_event_date FROM {inventory})
WHERE latest_event_date IS NOT NULL
