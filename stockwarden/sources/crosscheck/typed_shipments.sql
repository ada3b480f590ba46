SELECT nullif(COLUMNS(['shipment_id', 'po_id', 'supplier_id', 'store_id', 'product_id']), ''),
       try_cast(regexp_extract(COLUMNS(['shipped_date', 'received_date']),
           '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE),
       try_cast(regexp_extract(quantity_received,
           '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) + 0 AS quantity_received,
       nullif(delivery_status, '') AS delivery_status,
       try_cast(regexp_extract(delay_days,
           '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) + 0 AS delay_days,
       make_timestamp(epoch_us(landed_at)) AS landed_at
FROM shipments
