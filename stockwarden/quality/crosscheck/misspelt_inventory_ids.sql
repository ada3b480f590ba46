WITH unknown AS (
    SELECT 'store_id' AS key_column, store_id AS reported_id, failure_reason
    FROM {judged_inventory} WHERE contains(failure_reason, 'store_id_exists')
    UNION ALL
    SELECT 'product_id', product_id, failure_reason
    FROM {judged_inventory} WHERE contains(failure_reason, 'product_id_exists')
), known AS (
    SELECT *, upper(regexp_replace(master_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS plain_id
    FROM (
        SELECT 'store_id' AS key_column, store_id AS master_id FROM stores
        UNION SELECT 'product_id', product_id FROM products
    )
    QUALIFY count(*) OVER (PARTITION BY key_column, plain_id) = 1 AND plain_id <> ''
)
SELECT key_column, reported_id, master_id,
       count(*) AS quarantined_rows,
       count(*) FILTER (NOT contains(failure_reason, ';')) AS only_reason_rows
FROM unknown JOIN known USING (key_column)
WHERE plain_id = upper(regexp_replace(reported_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
GROUP BY ALL
