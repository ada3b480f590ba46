SELECT if(zone = 'curated', 'curated', 'quality') AS area,
       CASE zone WHEN 'quarantine' THEN 'quarantine_' WHEN 'quality' THEN 'dq_' ELSE '' END
           || table_name AS table_name,
       CASE WHEN zone = 'curated' THEN CASE table_name
           WHEN 'inventory_daily' THEN 'year,month'
           WHEN 'purchase_orders' THEN 'order_year,order_month'
           WHEN 'shipments' THEN 'received_year,received_month'
       END END AS partition_columns,
       coalesce(months, 0) AS partition_count,
       row_count
FROM {rows_per_loaded_table}
LEFT JOIN (
    SELECT zone, table_name, count(*) AS months
    FROM {load_restart_after_stop}
    WHERE zone = 'curated'
    GROUP BY ALL
) USING (zone, table_name)
