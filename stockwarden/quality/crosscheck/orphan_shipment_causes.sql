SELECT supplier_id, cause, count(*) AS shipment_rows,
       count(*) FILTER (failure_reason NOT LIKE '%;%') AS only_reason_rows,
       sum(quantity_received) AS quantity_received
FROM (
    SELECT *, CASE WHEN coalesce(trim(po_id, ' '), '') = '' THEN 'no_po_id'
                   WHEN po_id IN (SELECT po_id FROM purchase_orders) THEN 'order_quarantined'
                   ELSE 'order_unknown' END AS cause
    FROM {judged_shipments}
    WHERE contains(failure_reason, 'po_id_exists_in_purchase_orders')
)
GROUP BY ALL
