SELECT zone, table_name, count(*) FILTER ((failure_reason = '') = (zone = 'curated')) AS row_count
FROM (
    SELECT table_name, unnest(['curated', 'quarantine']) AS zone
    FROM (VALUES ('inventory_daily'), ('purchase_orders'), ('shipments')) AS facts (table_name)
)
LEFT JOIN {judged_facts} USING (table_name)
GROUP BY zone, table_name
UNION ALL SELECT 'curated', 'stores', count(*) FROM stores
UNION ALL SELECT 'curated', 'products', count(*) FROM products
UNION ALL SELECT 'curated', 'suppliers', count(*) FROM suppliers
UNION ALL SELECT 'quality', 'rule_results', count(*) FROM {rule_results}
UNION ALL SELECT 'quality', 'table_scores', count(*) FROM {table_scores}
