SELECT store_id, product_id, event_date, available_stock, coalesce(pending, 0) AS on_order,
       level AS reorder_level, quantity AS reorder_quantity,
       level - (available_stock + on_order) AS shortfall
FROM {latest_closing_stock}
JOIN {master_products} USING (product_id)
LEFT JOIN (
    SELECT store_id, product_id, sum(order_qty) AS pending
    FROM {current_orders}
    WHERE lower(trim(status, ' ')) IN ('open', 'delayed')
    GROUP BY ALL
) USING (store_id, product_id)
WHERE shortfall >= 0
