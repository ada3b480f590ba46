WITH versions AS (
    SELECT epoch_us(landed_at) AS landed, nullif(COLUMNS(* EXCLUDE (landed_at)), '')
    FROM product_updates
    UNION ALL
    SELECT NULL, nullif(COLUMNS(*), '') FROM products
)
SELECT DISTINCT ON (event_date, store_id, product_id)
       event_date, store_id, product_id, inventory_on_hand,
       level AS reorder_level, valid_from,
       inventory_on_hand <= level AS needs_reorder,
       level - inventory_on_hand AS units_below_threshold
FROM {rerun_replace_months}
JOIN (
    SELECT *, make_timestamp(landed)::DATE AS valid_from,
           try_cast(regexp_extract(reorder_level,
               '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) + 0 AS level
    FROM versions
) AS held USING (product_id)
WHERE valid_from IS NULL OR valid_from <= event_date
ORDER BY landed DESC, product_name DESC, category DESC, unit_price DESC, held.reorder_level DESC
