SELECT store_id, product_id, event_date, inventory_on_hand, available_stock,
       level AS reorder_level, inventory_on_hand <= level AS needs_reorder
FROM (
    SELECT DISTINCT ON (store_id, product_id)
           event_date, landed_at, * EXCLUDE (event_date, landed_at)
    FROM {singly_judged_inventory}
    WHERE failure_reason = '' AND landing_lag >= 0 AND inventory_on_hand IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
JOIN {master_products} USING (product_id)
