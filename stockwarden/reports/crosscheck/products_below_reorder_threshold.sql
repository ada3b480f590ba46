SELECT event_date, store_id, product_id, report.category, inventory_on_hand,
       level AS reorder_level, quantity AS reorder_quantity,
       level - inventory_on_hand AS units_below_threshold
FROM {passed_inventory} AS report JOIN {product_rows} USING (product_id)
WHERE units_below_threshold >= 0
