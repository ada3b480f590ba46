SELECT *,
       concat_ws('; ',
           if(trim(shipment_id, ' ') <> '', NULL, 'shipment_id_not_null'),
           if(po_id IN (SELECT po_id FROM {passed_orders}),
              NULL, 'po_id_exists_in_purchase_orders'),
           if(supplier_id IN (SELECT supplier_id FROM suppliers),
              NULL, 'supplier_id_exists_in_suppliers'),
           if(product_id IN (SELECT product_id FROM products),
              NULL, 'product_id_exists_in_products'),
           if(store_id IN (SELECT store_id FROM stores), NULL, 'store_id_exists_in_stores'),
           if(received_date < shipped_date, 'received_date_not_before_shipped_date', NULL),
           if(quantity_received < 0, 'quantity_received_non_negative', NULL)
       ) AS failure_reason
FROM {typed_shipments}
