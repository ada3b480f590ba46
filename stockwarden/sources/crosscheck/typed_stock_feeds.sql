-- Both stock feeds with their declared types, told apart by `feed`.
SELECT nullif(COLUMNS(['store_id', 'product_id', 'category', 'region']), ''),
       CASE WHEN trim(event_date, ' ') >= '0001' THEN
           try_cast(regexp_extract(event_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE)
       END AS event_date,
       try_cast(regexp_extract(
           COLUMNS(['inventory_on_hand', 'units_sold', 'units_ordered', 'demand_forecast',
                    'price', 'discount', 'available_stock']),
           '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) + 0,
       lower(trim(nullif(COLUMNS(['promotion_flag', 'stockout_flag']), ''), ' '))
           IN ('1', 'true', 'yes', 'y'),
       make_timestamp(epoch_us(landed_at)) AS landed_at,
       feed
FROM (
    SELECT *, 'daily' AS feed FROM inventory_daily
    UNION ALL
    SELECT *, 'resend' FROM inventory_resend
)
