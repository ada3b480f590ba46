-- Every id in every raw row, by table and column.
SELECT * REPLACE (nullif(id, '') AS id) FROM (
    SELECT 'inventory_daily' AS table_name, unnest(['store_id', 'product_id']) AS key_column,
           unnest([store_id, product_id]) AS id
    FROM inventory_daily
    UNION ALL
    SELECT 'purchase_orders', unnest(['po_id', 'store_id', 'product_id', 'supplier_id']),
           unnest([po_id, store_id, product_id, supplier_id])
    FROM purchase_orders
    UNION ALL
    SELECT 'shipments', unnest(['shipment_id', 'po_id']), unnest([shipment_id, po_id])
    FROM shipments
    UNION ALL
    SELECT 'products', unnest(['product_id', 'supplier_id']), unnest([product_id, supplier_id])
    FROM products
    UNION ALL
    SELECT 'stores', 'store_id', store_id FROM stores
    UNION ALL
    SELECT 'suppliers', 'supplier_id', supplier_id FROM suppliers
)
