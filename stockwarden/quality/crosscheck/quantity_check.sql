SELECT *, if(bad_rows > 0, 'FAIL', 'PASS') AS status FROM (
    SELECT 'products' AS table_name, 'reorder_level' AS column_name, count(*) AS row_count,
           count(*) FILTER (level < 0) AS bad_rows, count(*) - count(level) AS null_rows,
           min(level) AS min_value
    FROM {product_rows}
    UNION ALL
    SELECT 'products', 'reorder_quantity', count(*), count(*) FILTER (quantity <= 0),
           count(*) - count(quantity), min(quantity)
    FROM {product_rows}
    UNION ALL
    SELECT 'purchase_orders', 'order_qty', count(*), count(*) FILTER (order_qty <= 0),
           count(*) - count(order_qty), min(order_qty)
    FROM {typed_orders}
    UNION ALL
    SELECT 'shipments', 'quantity_received', count(*), count(*) FILTER (quantity_received < 0),
           count(*) - count(quantity_received), min(quantity_received)
    FROM {typed_shipments}
)
