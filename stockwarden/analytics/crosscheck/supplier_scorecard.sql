SELECT supplier_id, due_month, count(*) AS due_orders,
       avg(if(in_time >= order_qty, 1, 0)) AS on_time_in_full_rate,
       sum(least(in_all, order_qty)) / sum(order_qty) AS fill_rate,
       median(lead_days)::DOUBLE AS median_lead_days
FROM (
    SELECT po_id, supplier_id, order_qty,
           date_trunc('month', expected_delivery_date)::DATE AS due_month,
           sum(quantity_received) FILTER (received_date <= expected_delivery_date) AS in_time,
           coalesce(sum(quantity_received), 0) AS in_all,
           min(received_date - order_date) AS lead_days
    FROM {current_orders} LEFT JOIN {order_receipts} USING (po_id)
    WHERE order_date IS NOT NULL AND order_qty IS NOT NULL
        AND expected_delivery_date <= DATE '2024-06-30'
        AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
    GROUP BY ALL
)
GROUP BY ALL
