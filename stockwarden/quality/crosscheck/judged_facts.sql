-- Every fact row with its failure reason, its day and its main quantity.
SELECT 'inventory_daily' AS table_name, failure_reason, event_date AS day, units_sold AS quantity
FROM {judged_inventory}
UNION ALL
SELECT 'purchase_orders', failure_reason, order_date, order_qty FROM {judged_orders}
UNION ALL
SELECT 'shipments', failure_reason, received_date, quantity_received FROM {judged_shipments}
