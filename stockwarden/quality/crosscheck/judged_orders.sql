SELECT *,
       concat_ws('; ',
           if(trim(po_id, ' ') <> '', NULL, 'po_id_not_null'),
           if(product_id IN (SELECT product_id FROM products),
              NULL, 'product_id_exists_in_products'),
           if(store_id IN (SELECT store_id FROM stores), NULL, 'store_id_exists_in_stores'),
           if(supplier_id IN (SELECT supplier_id FROM suppliers),
              NULL, 'supplier_id_exists_in_suppliers'),
           if(expected_delivery_date < order_date, 'expected_delivery_not_before_order_date', NULL),
           if(order_qty <= 0, 'order_qty_positive', NULL)
       ) AS failure_reason
FROM {typed_orders}
