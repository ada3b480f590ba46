SELECT child_table, relation.key_column, parent_table,
       count(DISTINCT child.id) FILTER (parent.id IS NULL) AS missing_keys,
       count(child.id) FILTER (parent.id IS NULL) AS orphan_rows,
       count(child.table_name) FILTER (child.id IS NULL) AS null_rows,
       if(missing_keys > 0 OR (null_rows > 0 AND child_table IN ('purchase_orders', 'shipments')),
          'FAIL', 'PASS') AS status
FROM (VALUES
    ('stores', 'store_id', 'inventory_daily'),
    ('products', 'product_id', 'inventory_daily'),
    ('products', 'supplier_id', 'suppliers'),
    ('purchase_orders', 'store_id', 'stores'),
    ('purchase_orders', 'product_id', 'products'),
    ('purchase_orders', 'supplier_id', 'suppliers'),
    ('shipments', 'po_id', 'purchase_orders')
) AS relation (child_table, key_column, parent_table)
LEFT JOIN {raw_ids} AS child
    ON child.table_name = child_table AND child.key_column = relation.key_column
LEFT JOIN (SELECT DISTINCT * FROM {raw_ids}) AS parent
    ON parent.table_name = parent_table AND parent.key_column = relation.key_column
    AND parent.id = child.id
GROUP BY child_table, relation.key_column, parent_table
