SELECT table_name, key_column,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       count(copies) AS distinct_keys,
       row_count - distinct_keys AS duplicate_count,
       if(duplicate_count > 0, 'FAIL', 'PASS') AS status
FROM (VALUES
    ('stores', 'store_id'), ('products', 'product_id'), ('suppliers', 'supplier_id'),
    ('purchase_orders', 'po_id'), ('shipments', 'shipment_id')
) AS checked (table_name, key_column)
LEFT JOIN (SELECT *, count(*) AS copies FROM {raw_ids} GROUP BY ALL) USING (table_name, key_column)
GROUP BY table_name, key_column
