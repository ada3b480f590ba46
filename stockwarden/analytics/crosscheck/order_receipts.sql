SELECT po_id, received_date, quantity_received,
       sum(quantity_received) OVER (PARTITION BY po_id ORDER BY received_date) AS arrived
FROM {current_shipments}
WHERE received_date IS NOT NULL AND quantity_received > 0
