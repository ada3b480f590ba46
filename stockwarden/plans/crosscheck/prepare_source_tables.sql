SELECT (SELECT count(*) FROM {export_header_check} WHERE status <> 'ok') AS rejected_files,
       count(*) AS clean_row_count,
       count(DISTINCT store_id) AS number_of_stores,
       count(DISTINCT product_id) AS number_of_products,
       count(DISTINCT (event_date, store_id, product_id))
           FILTER (inventory_on_hand <= reorder_level) AS number_of_purchase_orders,
       (SELECT count(*) - count(DISTINCT store_id) FROM {derive_stores})
           AS duplicate_store_id_count,
       (SELECT count(*) - count(DISTINCT product_id) FROM {derive_products})
           AS duplicate_product_id_count,
       min(event_date) AS earliest_event_date
FROM {normalize_inventory} JOIN {derive_products} USING (product_id)
