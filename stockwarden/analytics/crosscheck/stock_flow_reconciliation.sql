SELECT event_date, store_id, product_id, previous_closing,
       coalesce(received, 0) AS received_units, inventory_on_hand,
       inventory_on_hand - previous_closing - received_units AS unexplained_units
FROM {passed_inventory}
JOIN (
    SELECT event_date + 1 AS event_date, store_id, product_id,
           inventory_on_hand - units_sold AS previous_closing
    FROM {passed_inventory}
) USING (event_date, store_id, product_id)
LEFT JOIN (
    SELECT received_date AS event_date, store_id, product_id, sum(quantity_received) AS received
    FROM {current_shipments}
    GROUP BY ALL
) USING (event_date, store_id, product_id)
WHERE abs(unexplained_units) > 0.001
