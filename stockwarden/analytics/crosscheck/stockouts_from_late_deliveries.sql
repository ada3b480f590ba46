WITH overdue AS (
    SELECT *, coalesce(arrival - 1, expected_delivery_date + 29) AS last_day
    FROM {current_orders}
    LEFT JOIN (SELECT po_id, min(received_date) AS arrival FROM {order_receipts} GROUP BY ALL)
        USING (po_id)
    WHERE lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
), assigned AS (
    SELECT report.product_id, supplier_id, po_id
    FROM {passed_inventory} AS report
    LEFT JOIN overdue ON overdue.store_id = report.store_id
        AND overdue.product_id = report.product_id
        AND event_date BETWEEN expected_delivery_date AND last_day
    WHERE stockout_flag
    QUALIFY row_number() OVER (PARTITION BY event_date, report.store_id, report.product_id
                               ORDER BY expected_delivery_date, po_id) = 1
)
SELECT supplier_id, count(*) AS stockout_days, count(DISTINCT po_id) AS late_orders,
       count(DISTINCT product_id) AS products_affected
FROM assigned
GROUP BY ALL
