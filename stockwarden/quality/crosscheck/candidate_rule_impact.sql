WITH candidates (table_name, rule_name, severity, position) AS (VALUES
    ('inventory_daily', 'event_date_not_after_landing', 'High', 1),
    ('inventory_daily', 'inventory_on_hand_not_null', 'High', 2),
    ('inventory_daily', 'units_sold_not_null', 'High', 3),
    ('inventory_daily', 'price_not_null', 'High', 4),
    ('inventory_daily', 'units_sold_within_stock', 'Medium', 5),
    ('inventory_daily', 'units_ordered_non_negative', 'Medium', 6),
    ('inventory_daily', 'discount_is_percentage', 'Medium', 7),
    ('purchase_orders', 'order_date_not_null', 'High', 1),
    ('purchase_orders', 'order_qty_not_null', 'High', 2),
    ('purchase_orders', 'status_is_known', 'Medium', 3),
    ('shipments', 'receipt_is_dated', 'High', 1),
    ('shipments', 'quantity_received_not_null', 'Medium', 2)
), verdicts AS (
    SELECT 'inventory_daily' AS table_name,
           [event_date > landed_at::DATE, inventory_on_hand IS NULL, units_sold IS NULL,
            price IS NULL, units_sold > inventory_on_hand, units_ordered < 0,
            discount < 0 OR discount > 100] AS fails
    FROM {judged_inventory} WHERE failure_reason = ''
    UNION ALL
    SELECT 'purchase_orders',
           [order_date IS NULL, order_qty IS NULL, status IS NULL
            OR lower(trim(status, ' ')) NOT IN ('open', 'received', 'delayed', 'cancelled')]
    FROM {passed_orders}
    UNION ALL
    SELECT 'shipments', [quantity_received > 0 AND received_date IS NULL, quantity_received IS NULL]
    FROM {passed_shipments}
)
SELECT table_name, rule_name, severity,
       count(fails) AS checked_rows,
       count(*) FILTER (fails[position]) AS failing_rows,
       count(*) FILTER (fails[position] AND len([1 FOR failed IN fails IF failed]) = 1)
           AS only_reason_rows,
       failing_rows / nullif(checked_rows, 0) AS failing_share
FROM candidates LEFT JOIN verdicts USING (table_name)
GROUP BY table_name, rule_name, severity
