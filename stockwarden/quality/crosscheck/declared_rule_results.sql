WITH counted AS (
    SELECT 'inventory_daily' AS table_name, count(*) AS checked_rows, MAP {
        'complete product_id': count(*) FILTER (product_id IS NULL),
        'complete store_id': count(*) FILTER (store_id IS NULL),
        'complete event_date': count(*) FILTER (event_date IS NULL),
        'non_negative inventory_on_hand': count(*) FILTER (inventory_on_hand < 0),
        'non_negative units_sold': count(*) FILTER (units_sold < 0),
        'non_negative units_ordered': count(*) FILTER (units_ordered < 0),
        'positive price': count(*) FILTER (price <= 0)
    } AS failures
    FROM {typed_inventory}
    UNION ALL
    SELECT 'products', count(*), MAP {
        'complete product_id': count(*) FILTER (product_id IS NULL),
        'complete supplier_id': count(*) FILTER (supplier_id IS NULL),
        'non_negative reorder_level': count(*) FILTER (level < 0),
        'positive reorder_quantity': count(*) FILTER (quantity <= 0),
        'exists supplier_id': count(*) FILTER (known IS NOT TRUE)
    }
    FROM (SELECT *, supplier_id IN (SELECT supplier_id FROM suppliers) AS known FROM {product_rows})
    UNION ALL
    SELECT 'purchase_orders', count(*), MAP {
        'complete po_id': count(*) FILTER (po_id IS NULL),
        'complete supplier_id': count(*) FILTER (supplier_id IS NULL),
        'complete order_date': count(*) FILTER (order_date IS NULL),
        'positive order_qty': count(*) FILTER (order_qty <= 0)
    }
    FROM {typed_orders}
)
SELECT table_name, split_part(rule.key, ' ', 2) AS column_name,
       split_part(rule.key, ' ', 1) AS check_name, checked_rows, rule.value AS failed_row_count,
       if(rule.value > 0, 'FAIL', 'PASS') AS status
FROM (SELECT *, unnest(map_entries(failures)) AS rule FROM counted)
