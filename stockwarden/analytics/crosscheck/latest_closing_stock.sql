SELECT DISTINCT ON (store_id, product_id) store_id, product_id, event_date, available_stock
FROM {passed_inventory}
WHERE event_date <= DATE '2024-06-30' AND available_stock IS NOT NULL
ORDER BY event_date DESC
