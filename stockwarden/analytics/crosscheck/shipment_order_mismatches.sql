SELECT shipment_id, po_id, shipped.supplier_id, ordered.supplier_id AS order_supplier_id,
       quantity_received,
       concat_ws(',',
           if(shipped.supplier_id <> ordered.supplier_id, 'supplier_id', NULL),
           if(shipped.store_id <> ordered.store_id, 'store_id', NULL),
           if(shipped.product_id <> ordered.product_id, 'product_id', NULL),
           if(shipped_date < order_date, 'shipped_before_order', NULL),
           if(lower(trim(status, ' ')) = 'cancelled', 'order_cancelled', NULL)) AS mismatches
FROM {current_shipments} AS shipped JOIN {current_orders} AS ordered USING (po_id)
WHERE mismatches <> ''
