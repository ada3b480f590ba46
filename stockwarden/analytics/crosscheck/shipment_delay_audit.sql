SELECT shipment_id, po_id, shipment.supplier_id, received_date, expected_delivery_date,
       (received_date - expected_delivery_date)::INT AS computed_delay_days,
       delay_days AS stated_delay_days, computed_delay_days = delay_days AS delay_agrees
FROM {passed_shipments} AS shipment JOIN {current_orders} USING (po_id)
