SELECT * EXCLUDE (promotion),
       (lower(promotion) IN ('1', 'true', 'yes', 'y')) IS TRUE AS promotion_flag,
       inventory_on_hand - units_sold AS available_stock,
       (available_stock <= 0) IS TRUE AS stockout_flag
FROM {export_values}
WHERE file_id IN (SELECT file_id FROM {export_header_check} WHERE status = 'ok')
    AND event_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
