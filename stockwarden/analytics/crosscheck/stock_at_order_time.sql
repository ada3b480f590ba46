SELECT po_id, placed.store_id, placed.product_id, order_date, event_date AS stock_date,
       inventory_on_hand, level AS reorder_level, inventory_on_hand <= level AS was_needed
FROM {current_orders} AS placed
JOIN {master_products} USING (product_id)
LEFT JOIN (SELECT * FROM {passed_inventory} WHERE inventory_on_hand IS NOT NULL) AS report
    ON report.store_id = placed.store_id AND report.product_id = placed.product_id
    AND event_date <= order_date
QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY event_date DESC) = 1
