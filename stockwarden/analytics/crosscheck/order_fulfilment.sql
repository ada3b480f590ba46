SELECT po_id, supplier_id, order_qty, expected_delivery_date,
       count(received_date) AS receipt_count,
       coalesce(sum(quantity_received), 0) AS received_qty,
       min(received_date) AS first_received_date,
       min(received_date) FILTER (arrived >= order_qty) AS completed_date,
       CASE WHEN receipt_count = 0 THEN 'none' WHEN order_qty IS NULL THEN 'unknown'
            ELSE ['short', 'complete', 'over'][2 + sign(received_qty - order_qty)]
       END AS fulfilment
FROM {current_orders} LEFT JOIN {order_receipts} USING (po_id)
GROUP BY po_id, supplier_id, order_qty, expected_delivery_date
