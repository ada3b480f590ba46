WITH waiting AS (
    SELECT supplier_id, DATE '2024-06-30' - expected_delivery_date AS days_overdue,
           order_qty - (SELECT coalesce(sum(quantity_received), 0) FROM {order_receipts}
                        WHERE po_id = ordered.po_id AND received_date <= DATE '2024-06-30') AS owed
    FROM {current_orders} AS ordered
    WHERE lower(trim(status, ' ')) IN ('open', 'delayed')
)
SELECT supplier_id,
       CASE WHEN days_overdue > 90 THEN 91 WHEN days_overdue > 30 THEN 31
            WHEN days_overdue > 7 THEN 8 ELSE 1 END AS overdue_from_days,
       count(*) AS overdue_orders,
       sum(owed) AS outstanding_qty,
       max(days_overdue)::INTEGER AS longest_overdue_days
FROM waiting
WHERE days_overdue > 0 AND owed > 0
GROUP BY ALL
