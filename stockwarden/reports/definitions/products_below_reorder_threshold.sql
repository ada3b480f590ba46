-- Reports with stock at or below a reorder level. A product entered twice is listed twice.
SELECT event_date, store_id, product_id, category, inventory_on_hand,
       reorder_level, reorder_quantity,
       reorder_level - inventory_on_hand AS units_below_threshold
FROM {inventory}
JOIN ({reorder_levels}) USING (product_id)
WHERE inventory_on_hand <= reorder_level
