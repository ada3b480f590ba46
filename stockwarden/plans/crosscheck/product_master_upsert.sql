SELECT * EXCLUDE (landed),
       CASE WHEN landed IS NULL THEN 'kept'
            WHEN product_id IN (SELECT product_id FROM products) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM (
    SELECT DISTINCT ON (product_id) * FROM (
        SELECT epoch_us(landed_at) AS landed, nullif(COLUMNS(* EXCLUDE (landed_at)), '')
        FROM product_updates
        UNION ALL
        SELECT NULL, nullif(COLUMNS(*), '') FROM products
    )
    ORDER BY ALL DESC NULLS LAST
)
WHERE trim(product_id, ' ') <> ''
