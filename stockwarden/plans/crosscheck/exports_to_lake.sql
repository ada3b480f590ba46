WITH reports AS (
    SELECT concat_ws('; ',
        if(inventory_on_hand < 0, 'inventory_on_hand_non_negative', NULL),
        if(units_sold < 0, 'units_sold_non_negative', NULL),
        if(price <= 0, 'price_positive', NULL),
        if(count(*) OVER (PARTITION BY event_date, store_id, product_id) > 1,
           'duplicate_logical_key', NULL)) AS failure_reason
    FROM {normalize_inventory}
), orders AS (
    SELECT DISTINCT event_date, store_id, product_id,
        if(product_id IN (
               SELECT product_id FROM {master_products} JOIN suppliers USING (supplier_id)),
           '', 'supplier_id_exists_in_suppliers') AS failure_reason
    FROM {normalize_inventory} JOIN {derive_products} USING (product_id)
    WHERE inventory_on_hand <= reorder_level
)
SELECT table_name, if(failure_reason = '', 'curated', 'quarantine') AS zone, failure_reason,
       count(*) AS row_count
FROM (
    SELECT 'inventory_daily' AS table_name, failure_reason FROM reports
    UNION ALL SELECT 'purchase_orders', failure_reason FROM orders
    UNION ALL SELECT 'stores', '' FROM {derive_stores}
    UNION ALL SELECT 'products', '' FROM {derive_products}
    UNION ALL SELECT 'suppliers', '' FROM suppliers
)
GROUP BY ALL
