-- Every data line's required fields, typed.
SELECT file_id, line_no,
       CASE WHEN trim(event_date, ' ') >= '0001' THEN
           try_cast(regexp_extract(event_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE)
       END AS event_date,
       nullif(regexp_replace(COLUMNS(['store_id', 'product_id', 'category', 'region', 'promotion']),
           '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''),
       try_cast(regexp_extract(
           COLUMNS(['inventory_on_hand', 'units_sold', 'units_ordered', 'demand_forecast',
                    'price', 'discount']),
           '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) + 0
FROM (
    SELECT file_id, line_no,
           fields[list_position(names, 'event_date')] AS event_date,
           fields[list_position(names, 'store_id')] AS store_id,
           fields[list_position(names, 'product_id')] AS product_id,
           fields[list_position(names, 'category')] AS category,
           fields[list_position(names, 'region')] AS region,
           fields[list_position(names, 'inventory_on_hand')] AS inventory_on_hand,
           fields[list_position(names, 'units_sold')] AS units_sold,
           fields[list_position(names, 'units_ordered')] AS units_ordered,
           fields[list_position(names, 'demand_forecast')] AS demand_forecast,
           fields[list_position(names, 'price')] AS price,
           fields[list_position(names, 'discount')] AS discount,
           fields[list_position(names, 'promotion_flag')] AS promotion
    FROM {export_fields} JOIN {export_headers} USING (file_id)
    WHERE NOT is_header AND line <> ''
)
