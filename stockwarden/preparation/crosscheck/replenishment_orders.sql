SELECT printf('PO%08d', row_number() OVER (ORDER BY event_date, store_id, product_id)) AS po_id,
       product_id, supplier_id, store_id, quantity AS order_qty, event_date AS order_date,
       event_date + if(lead_days BETWEEN 0 AND 999, floor(lead_days), 5)::INT
           AS expected_delivery_date
FROM (
    SELECT DISTINCT event_date, store_id, product_id, supplier_id, quantity
    FROM {typed_inventory} JOIN {master_products} USING (product_id)
    WHERE inventory_on_hand <= level AND event_date IS NOT NULL
        AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
)
LEFT JOIN {master_suppliers} USING (supplier_id)
