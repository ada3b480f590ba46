SELECT nullif(COLUMNS(['po_id', 'product_id', 'supplier_id', 'store_id']), ''),
       try_cast(regexp_extract(order_qty,
           '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) + 0 AS order_qty,
       try_cast(regexp_extract(COLUMNS(['order_date', 'expected_delivery_date']),
           '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE),
       nullif(status, '') AS status,
       make_timestamp(epoch_us(landed_at)) AS landed_at
FROM purchase_orders
