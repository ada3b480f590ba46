SELECT shipment_id, shipment.po_id, received_date, quantity_received,
       placed.po_id IS NOT NULL AS matched, order_qty, expected_delivery_date,
       (received_date - expected_delivery_date)::INT AS computed_delay_days
FROM {typed_shipments} AS shipment
LEFT JOIN (SELECT * FROM {typed_orders} WHERE trim(po_id, ' ') <> '') AS placed
    ON placed.po_id = shipment.po_id
    AND placed.landed_at >= shipment.landed_at - INTERVAL 720 HOURS
    AND placed.landed_at <= shipment.landed_at + INTERVAL 720 HOURS
