WITH versions AS (
    SELECT DISTINCT ON (product_id, landed) * FROM (
        SELECT epoch_us(landed_at) AS landed, nullif(COLUMNS(* EXCLUDE (landed_at)), '')
        FROM product_updates
        UNION ALL
        SELECT NULL, nullif(COLUMNS(*), '') FROM products
    )
    WHERE trim(product_id, ' ') <> ''
    ORDER BY ALL DESC NULLS LAST
)
SELECT product_id, make_timestamp(landed) AS changed_at, column_name,
       lag(new_value) OVER (PARTITION BY product_id, column_name ORDER BY landed NULLS FIRST)
           AS old_value,
       new_value
FROM versions
UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (product_id, landed))))
QUALIFY landed IS NOT NULL AND old_value IS DISTINCT FROM new_value
