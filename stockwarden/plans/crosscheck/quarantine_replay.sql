WITH waiting AS (
    SELECT 'inventory_daily' AS table_name, failure_reason, product_id, NULL AS po_id
    FROM {judged_inventory}
    UNION ALL SELECT 'purchase_orders', failure_reason, product_id, po_id FROM {judged_orders}
    UNION ALL SELECT 'shipments', failure_reason, product_id, po_id FROM {judged_shipments}
), with_products AS (
    SELECT *, if(product_id IN (SELECT product_id FROM product_updates),
                 replace(failure_reason, 'product_id_exists_in_products', ''),
                 failure_reason) AS remaining
    FROM waiting
), with_orders AS (
    SELECT * REPLACE (
        if(po_id IN (SELECT po_id FROM with_products
                     WHERE table_name = 'purchase_orders' AND remaining = ''),
           replace(remaining, 'po_id_exists_in_purchase_orders', ''), remaining) AS remaining)
    FROM with_products
)
SELECT table_name,
       count(*) FILTER (failure_reason <> '') AS quarantined_before,
       count(*) FILTER (failure_reason <> '' AND trim(remaining, '; ') = '') AS released_rows,
       count(*) FILTER (trim(remaining, '; ') <> '') AS quarantined_after,
       count(*) FILTER (trim(remaining, '; ') = '') AS curated_after
FROM (VALUES ('inventory_daily'), ('purchase_orders'), ('shipments')) AS facts (table_name)
LEFT JOIN with_orders USING (table_name)
GROUP BY ALL
